WITH r AS (
  SELECT source, title,
    row_number() OVER (PARTITION BY url ORDER BY published_at ASC NULLS LAST, title ASC NULLS LAST,
        source ASC NULLS LAST, summary ASC NULLS LAST, language ASC NULLS LAST) AS rn
  FROM raw_articles),
x AS (
  SELECT source, CASE WHEN rn > 1 THEN 'duplicate_url' ELSE 'low_quality' END AS reason
  FROM r WHERE rn > 1 OR title IS NULL OR length(title) <= 10)
SELECT source, reason, CAST(count(*) AS BIGINT) AS rows FROM x GROUP BY source, reason
