-- Unicode full lower-casing turns a dotted capital I into i plus a combining dot; spell that out first.
WITH f AS (SELECT id, lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))) AS t FROM fact_articles)
SELECT id,
  CAST(contains(t, 'bank indonesia') AS INTEGER) AS mentions_bank_indonesia,
  CAST(contains(t, 'bi rate') AS INTEGER) AS mentions_bi_rate,
  CAST(contains(t, 'ihsg') AS INTEGER) AS mentions_ihsg,
  CAST(contains(t, 'rupiah') AS INTEGER) AS mentions_rupiah,
  CAST(contains(t, 'inflasi') AS INTEGER) AS mentions_inflasi,
  CAST(contains(t, 'ojk') AS INTEGER) AS mentions_ojk
FROM f
