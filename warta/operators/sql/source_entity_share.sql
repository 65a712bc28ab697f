WITH recent AS (
  SELECT source, lower(replace(title, 'İ', 'i' || chr(775))) AS title
  FROM fact_articles
  WHERE published_date >= (SELECT max(published_date) FROM fact_articles) - 7
)
SELECT source, entity, count(*) AS articles,
  count(*) FILTER (WHERE contains(title, lower(entity))) AS mentions,
  count(*) FILTER (WHERE contains(title, lower(entity))) / count(*) AS share
FROM recent CROSS JOIN (VALUES ('Bank Indonesia'), ('BI rate'), ('IHSG'), ('rupiah'), ('inflasi'), ('OJK')) AS tracked(entity)
GROUP BY source, entity
