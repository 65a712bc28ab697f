WITH f AS (SELECT published_date, lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))) AS t FROM fact_articles)
SELECT published_date,
  CAST(count(*) AS BIGINT) AS total_articles,
  CAST(sum(CAST(contains(t, 'bank indonesia') AS INTEGER)) AS BIGINT) AS mentions_bank_indonesia,
  CAST(sum(CAST(contains(t, 'bi rate') AS INTEGER)) AS BIGINT) AS mentions_bi_rate,
  CAST(sum(CAST(contains(t, 'ihsg') AS INTEGER)) AS BIGINT) AS mentions_ihsg,
  CAST(sum(CAST(contains(t, 'rupiah') AS INTEGER)) AS BIGINT) AS mentions_rupiah,
  CAST(sum(CAST(contains(t, 'inflasi') AS INTEGER)) AS BIGINT) AS mentions_inflasi,
  CAST(sum(CAST(contains(t, 'ojk') AS INTEGER)) AS BIGINT) AS mentions_ojk
FROM f GROUP BY published_date
