WITH r AS (SELECT response_id, lower(keyword) AS kw, CAST(fetched_at AS DATE) - days_back AS bound FROM gdelt_payloads),
c AS (
  SELECT r.response_id, f.id, f.url, f.title, f.published_date,
    row_number() OVER (PARTITION BY r.response_id ORDER BY f.published_date DESC, f.url ASC NULLS LAST, f.id ASC) AS rank
  FROM r JOIN fact_articles f
    ON contains(lower(replace(f.title, 'İ', 'i' || chr(775))), r.kw) AND lower(f.language) = 'id' AND f.published_date >= r.bound)
SELECT response_id, CAST(rank AS INTEGER) AS rank, id, url, title, published_date FROM c WHERE rank <= 250
