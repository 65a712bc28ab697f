WITH f AS (SELECT lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))) AS t FROM fact_articles),
e(position, column_name, name) AS (VALUES
  (1, 'mentions_bank_indonesia', 'bank indonesia'), (2, 'mentions_bi_rate', 'bi rate'),
  (3, 'mentions_ihsg', 'ihsg'), (4, 'mentions_rupiah', 'rupiah'),
  (5, 'mentions_inflasi', 'inflasi'), (6, 'mentions_ojk', 'ojk')),
tot AS (SELECT e.position, e.column_name,
               coalesce((SELECT sum(CAST(contains(f.t, e.name) AS INTEGER)) FROM f), 0) AS total FROM e)
SELECT CAST((SELECT count(*) FROM fact_articles) AS BIGINT) AS total_articles,
       CAST((SELECT count(*) FROM (SELECT DISTINCT published_date FROM fact_articles)) AS BIGINT) AS days_analyzed,
       (SELECT column_name FROM tot ORDER BY total DESC, position ASC LIMIT 1) AS top_entity
