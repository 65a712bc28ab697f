WITH s AS (
  SELECT title, count(*) OVER (PARTITION BY url) AS copies,
         row_number() OVER (PARTITION BY url ORDER BY published_at ASC NULLS LAST, title ASC NULLS LAST,
             source ASC NULLS LAST, summary ASC NULLS LAST, language ASC NULLS LAST) AS rn
  FROM raw_articles),
c AS (
  SELECT (SELECT count(*) FROM raw_articles) AS initial_count,
         (SELECT count(*) FROM raw_articles) - count(*) AS url_duplicates,
         count(*) FILTER (WHERE title IS NULL OR length(title) <= 10) AS low_quality
  FROM s WHERE rn = 1)
SELECT CAST(initial_count AS BIGINT) AS initial_count,
       CAST(initial_count - url_duplicates - low_quality AS BIGINT) AS final_count,
       CAST(url_duplicates + low_quality AS BIGINT) AS duplicates_removed,
       CAST(url_duplicates AS BIGINT) AS url_duplicates,
       CAST(low_quality AS BIGINT) AS low_quality
FROM c
