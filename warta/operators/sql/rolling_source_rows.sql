SELECT id, source, published_date, url,
  CAST(count(*) OVER (PARTITION BY source ORDER BY published_date ASC NULLS FIRST, url ASC NULLS FIRST, id ASC
                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d_count
FROM fact_articles
