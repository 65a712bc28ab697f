WITH f AS (
  SELECT published_date, CAST(created_at AS DATE) AS known_date, lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))) AS t
  FROM fact_articles
), known AS (SELECT DISTINCT published_date, known_date FROM f)
SELECT k.published_date, k.known_date,
  count(*) AS total_articles,
  count(*) FILTER (WHERE contains(t, 'bank indonesia')) AS mentions_bank_indonesia,
  count(*) FILTER (WHERE contains(t, 'bi rate')) AS mentions_bi_rate,
  count(*) FILTER (WHERE contains(t, 'ihsg')) AS mentions_ihsg,
  count(*) FILTER (WHERE contains(t, 'rupiah')) AS mentions_rupiah,
  count(*) FILTER (WHERE contains(t, 'inflasi')) AS mentions_inflasi,
  count(*) FILTER (WHERE contains(t, 'ojk')) AS mentions_ojk
FROM known k JOIN f ON f.published_date IS NOT DISTINCT FROM k.published_date AND (k.known_date IS NULL OR f.known_date <= k.known_date)
GROUP BY k.published_date, k.known_date
