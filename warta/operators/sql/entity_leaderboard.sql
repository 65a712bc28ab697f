WITH f AS (SELECT lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))) AS t FROM fact_articles),
e(position, column_name, label, name) AS (VALUES
  (1, 'mentions_bank_indonesia', 'Bank Indonesia', 'bank indonesia'), (2, 'mentions_bi_rate', 'Bi Rate', 'bi rate'),
  (3, 'mentions_ihsg', 'Ihsg', 'ihsg'), (4, 'mentions_rupiah', 'Rupiah', 'rupiah'),
  (5, 'mentions_inflasi', 'Inflasi', 'inflasi'), (6, 'mentions_ojk', 'Ojk', 'ojk')),
tot AS (SELECT e.position, e.column_name, e.label,
               coalesce((SELECT sum(CAST(contains(f.t, e.name) AS INTEGER)) FROM f), 0) AS total FROM e)
SELECT CAST(row_number() OVER (ORDER BY total DESC, position ASC) AS INTEGER) AS rank,
       label, column_name, CAST(total AS BIGINT) AS total
FROM tot
