WITH f AS (SELECT lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))) AS t FROM fact_articles),
e(position, column_name, name) AS (VALUES
  (1, 'mentions_bank_indonesia', 'bank indonesia'), (2, 'mentions_bi_rate', 'bi rate'),
  (3, 'mentions_ihsg', 'ihsg'), (4, 'mentions_rupiah', 'rupiah'),
  (5, 'mentions_inflasi', 'inflasi'), (6, 'mentions_ojk', 'ojk'))
SELECT CAST(e.position AS INTEGER) AS position, e.column_name,
       CAST(coalesce((SELECT sum(CAST(contains(f.t, e.name) AS INTEGER)) FROM f), 0) AS BIGINT) AS total
FROM e
