WITH titles AS (
  SELECT CAST(date_trunc('week', published_date) AS DATE) AS week_start, lower(replace(title, 'İ', 'i' || chr(775))) AS title
  FROM fact_articles
  WHERE published_date IS NOT NULL
), toned AS (
  SELECT week_start, entity, count(*) AS articles,
    count(*) FILTER (WHERE regexp_matches(title, 'naik|meningkat|menguat|membaik')) AS rising,
    count(*) FILTER (WHERE regexp_matches(title, 'turun|menurun|melemah|memburuk')) AS falling,
    (rising - falling) / articles AS tone
  FROM titles JOIN (VALUES ('Bank Indonesia'), ('BI rate'), ('IHSG'), ('rupiah'), ('inflasi'), ('OJK')) AS tracked(entity) ON contains(title, lower(entity))
  GROUP BY week_start, entity
)
SELECT t.*, t.tone - b.tone AS change
FROM toned t LEFT JOIN toned b ON b.entity = t.entity AND b.week_start = t.week_start - 7
