WITH f AS (SELECT published_date, lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))) AS t FROM fact_articles),
e(position, entity, slug, name) AS (VALUES
  (1, 'Bank Indonesia', 'bank_indonesia', 'bank indonesia'), (2, 'BI rate', 'bi_rate', 'bi rate'),
  (3, 'IHSG', 'ihsg', 'ihsg'), (4, 'rupiah', 'rupiah', 'rupiah'),
  (5, 'inflasi', 'inflasi', 'inflasi'), (6, 'OJK', 'ojk', 'ojk'))
SELECT d.published_date, CAST(e.position AS INTEGER) AS position, e.entity, e.slug,
       CAST(sum(CAST(contains(f.t, e.name) AS INTEGER)) AS BIGINT) AS mentions
FROM (SELECT DISTINCT published_date FROM fact_articles) d CROSS JOIN e
JOIN f ON f.published_date IS NOT DISTINCT FROM d.published_date
GROUP BY d.published_date, e.position, e.entity, e.slug
