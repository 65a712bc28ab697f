WITH f AS (SELECT published_date, lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))) AS t FROM fact_articles),
e(slug, name) AS (VALUES ('bank_indonesia', 'bank indonesia'), ('bi_rate', 'bi rate'), ('ihsg', 'ihsg'),
                         ('rupiah', 'rupiah'), ('inflasi', 'inflasi'), ('ojk', 'ojk')),
r AS (SELECT request_id, entity, CAST(coalesce(days, 7) AS INTEGER) AS days,
             replace(lower(entity), ' ', '_') AS slug, CAST(requested_at AS DATE) AS as_of FROM trend_requests),
k AS (SELECT r.*, e.name, e.name IS NOT NULL AS known FROM r LEFT JOIN e ON r.slug = e.slug),
tot AS (SELECT k.request_id,
               (SELECT coalesce(sum(CAST(contains(f.t, k.name) AS INTEGER)), 0) FROM f
                 WHERE f.published_date >= k.as_of - k.days) AS total
        FROM k WHERE known)
SELECT k.request_id, k.entity, k.days, k.known,
       CAST(coalesce(tot.total, 0) AS BIGINT) AS total,
       CAST(CASE WHEN NOT k.known THEN 0 WHEN coalesce(tot.total, 0) > 2 THEN 1 ELSE -1 END AS INTEGER) AS direction
FROM k LEFT JOIN tot USING (request_id)
