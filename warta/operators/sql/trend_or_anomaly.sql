WITH dated AS (
  SELECT published_date, lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))) AS title FROM fact_articles WHERE published_date IS NOT NULL
), calendar AS (
  SELECT CAST(unnest(generate_series(min(published_date), max(published_date), INTERVAL 1 DAY)) AS DATE) AS day FROM dated
), days AS (
  SELECT entity, day, CAST(count(title) AS HUGEINT) AS mentions
  FROM calendar CROSS JOIN (VALUES ('Bank Indonesia'), ('BI rate'), ('IHSG'), ('rupiah'), ('inflasi'), ('OJK')) AS tracked(entity)
  LEFT JOIN dated ON published_date = day AND contains(title, lower(entity))
  GROUP BY entity, day
), compared AS (
  SELECT d.entity, d.day, any_value(d.mentions) AS m,
    sum(o.mentions) FILTER (WHERE o.day < d.day) AS s,
    sum(o.mentions * o.mentions) FILTER (WHERE o.day < d.day) AS q,
    sum(o.mentions) FILTER (WHERE o.day > d.day) AS a,
    count(*) FILTER (WHERE o.day > d.day) AS following
  FROM days d JOIN days o ON o.entity = d.entity AND o.day BETWEEN d.day - 28 AND d.day + 7
  GROUP BY d.entity, d.day
  HAVING count(*) FILTER (WHERE o.day < d.day) = 28
)
SELECT entity, day AS published_date, CAST(m AS BIGINT) AS mentions, s / 28 AS usual, sqrt(28 * q - s * s) / 28 AS spread,
  CASE WHEN following = 7 THEN a / 7 END AS after,
  CASE
    WHEN (28 * m - s) * (28 * m - s) <= 9 * (28 * q - s * s) THEN 'normal'
    WHEN following < 7 THEN 'open'
    WHEN 28 * m > s AND 8 * a >= s + 28 * m OR 28 * m < s AND 8 * a <= s + 28 * m THEN 'trend'
    ELSE 'anomaly'
  END AS kind
FROM compared
