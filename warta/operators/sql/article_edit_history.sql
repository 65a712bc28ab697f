WITH landed AS (
  SELECT *, row_number() OVER w AS n, lag(title) OVER w AS title_before, lag(summary) OVER w AS summary_before
  FROM raw_articles
  WHERE url <> ''
  WINDOW w AS (PARTITION BY url ORDER BY landed_at NULLS LAST, title NULLS LAST, summary NULLS LAST, source NULLS LAST)
), numbered AS (
  SELECT *, CAST(count(*) FILTER (
    WHERE n = 1 OR title IS DISTINCT FROM title_before OR summary IS DISTINCT FROM summary_before
  ) OVER (PARTITION BY url ORDER BY n) AS INTEGER) AS version
  FROM landed
), versions AS (
  SELECT url, version, title, summary, min(landed_at) AS valid_from, count(*) AS copies, count(DISTINCT source) AS sources
  FROM numbered
  GROUP BY url, version, title, summary
)
SELECT url, version, title, summary, valid_from,
  lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to, copies, sources
FROM versions
