WITH dated AS (
  SELECT id, CAST(date_trunc('week', published_date) AS DATE) AS week,
    regexp_extract_all(lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))), '[\p{L}\p{M}\p{Nd}]+') AS words
  FROM fact_articles
  WHERE published_date IS NOT NULL
), terms AS (
  SELECT id, week, unnest(words) AS term FROM dated
  UNION
  SELECT id, week, unnest(list_transform(range(1, len(words)), lambda k: words[k] || ' ' || words[k + 1])) FROM dated
), counts AS (
  SELECT week, term, count(*) AS articles FROM terms
  WHERE NOT regexp_matches(term, 'bank indonesia|bi rate|ihsg|rupiah|inflasi|ojk')
  GROUP BY week, term
), weeks AS (SELECT week, count(*) AS n FROM dated GROUP BY week),
compared AS (SELECT w.week, w.n, sum(b.n) AS n_before FROM weeks w JOIN weeks b ON b.week BETWEEN w.week - 28 AND w.week - 1 GROUP BY w.week, w.n),
rising AS (
  SELECT c.week, c.term, c.articles, coalesce(sum(b.articles), 0) / any_value(n_before) * any_value(n) AS usual,
    round((c.articles - usual) / sqrt(usual + 1), 9) AS surge
  FROM counts c JOIN compared USING (week) LEFT JOIN counts b ON b.term = c.term AND b.week BETWEEN c.week - 28 AND c.week - 1
  GROUP BY c.week, c.term, c.articles
)
SELECT week AS week_start, CAST(row_number() OVER (PARTITION BY week ORDER BY surge DESC, term) AS INTEGER) AS rank, term, articles, usual, surge
FROM rising
QUALIFY rank <= 20
