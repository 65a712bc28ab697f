WITH d AS (SELECT source, published_date, count(*) AS day_count FROM fact_articles
           WHERE published_date IS NOT NULL GROUP BY source, published_date)
SELECT a.source, a.published_date, CAST(a.day_count AS BIGINT) AS day_count,
       CAST((SELECT sum(b.day_count) FROM d b WHERE b.source IS NOT DISTINCT FROM a.source
              AND b.published_date BETWEEN a.published_date - 6 AND a.published_date) AS BIGINT) AS rolling_7d_count
FROM d a
