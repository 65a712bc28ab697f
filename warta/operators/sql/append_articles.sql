WITH ia AS (
WITH d AS (
  SELECT source, title, url, summary, published_at, language
  FROM (SELECT *, row_number() OVER (
          PARTITION BY url
          ORDER BY published_at ASC NULLS LAST, title ASC NULLS LAST, source ASC NULLS LAST,
                   summary ASC NULLS LAST, language ASC NULLS LAST) AS rn
        FROM raw_articles)
  WHERE rn = 1),
p AS (SELECT *, regexp_replace(published_at, '^\s+|\s+$', '', 'g') AS s FROM d)
SELECT source, title, url, summary,
  CASE
    WHEN regexp_full_match(s, '(\d{4}-\d{2}-\d{2})(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?)?')
      THEN CAST(try_strptime(substr(s, 1, 10), '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(s, '(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun),\s*)?(\d{1,2})\s+(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\s+(\d{4})\s+\d{1,2}:\d{2}(?::\d{2})?\s+(?:[+-]\d{4}|[A-Z]{1,5})')
      THEN CAST(try_strptime(
        regexp_extract(s, '(\d{1,2})\s+(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\s+(\d{4})', 1) || ' ' ||
        regexp_extract(s, '(\d{1,2})\s+(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\s+(\d{4})', 2) || ' ' ||
        regexp_extract(s, '(\d{1,2})\s+(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\s+(\d{4})', 3),
        '%d %b %Y') AS DATE)
    WHEN regexp_full_match(s, '\d{8}T\d{6}Z')
      THEN CAST(try_strptime(substr(s, 1, 8), '%Y%m%d') AS DATE)
  END AS published_date,
  language
FROM p
WHERE title IS NOT NULL AND length(title) > 10
)
SELECT ia.* FROM ia
WHERE NOT EXISTS (SELECT 1 FROM fact_articles f WHERE f.url IS NOT DISTINCT FROM ia.url)
