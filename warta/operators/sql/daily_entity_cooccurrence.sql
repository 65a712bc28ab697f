WITH f AS (SELECT published_date, lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))) AS t FROM fact_articles),
e(pos, entity, name) AS (VALUES (1, 'Bank Indonesia', 'bank indonesia'), (2, 'BI rate', 'bi rate'), (3, 'IHSG', 'ihsg'),
                               (4, 'rupiah', 'rupiah'), (5, 'inflasi', 'inflasi'), (6, 'OJK', 'ojk')),
p AS (SELECT a.entity AS entity_a, a.name AS name_a, b.entity AS entity_b, b.name AS name_b FROM e a JOIN e b ON a.pos < b.pos),
d AS (SELECT DISTINCT published_date FROM fact_articles)
SELECT d.published_date, p.entity_a, p.entity_b,
  CAST((SELECT count(*) FROM f WHERE f.published_date IS NOT DISTINCT FROM d.published_date
        AND contains(f.t, p.name_a) AND contains(f.t, p.name_b)) AS BIGINT) AS articles
FROM d CROSS JOIN p
