SELECT source, title, url, summary, published_at, language
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY url
    ORDER BY published_at ASC NULLS LAST, title ASC NULLS LAST, source ASC NULLS LAST,
             summary ASC NULLS LAST, language ASC NULLS LAST) AS rn
  FROM raw_articles)
WHERE rn = 1
