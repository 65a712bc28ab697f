WITH hits AS (
WITH q AS (SELECT question_id, CAST(embedding AS DOUBLE[]) AS e FROM question_vectors),
a AS (SELECT url, CAST(embedding AS DOUBLE[]) AS e FROM article_vectors),
s AS (
  SELECT q.question_id, a.url,
    CASE WHEN sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(a.e, a.e)) = 0 THEN 0.0
         ELSE list_dot_product(q.e, a.e) / (sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(a.e, a.e))) END AS cosine
  FROM q CROSS JOIN a)
SELECT question_id, CAST(rank AS INTEGER) AS rank, url, cosine
FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(cosine, 9) DESC, url ASC) AS rank FROM s)
WHERE rank <= 5
)
SELECT h.question_id, h.rank, a.title, a.source,
  coalesce(strftime(a.published_date, '%Y-%m-%d'), '') AS date, h.url,
  round(h.cosine, 3) AS relevance_score, substr(a.document, 1, 200) AS snippet
FROM hits h LEFT JOIN article_vectors a USING (url)
