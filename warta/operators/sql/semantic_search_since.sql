WITH q AS (SELECT v.question_id, CAST(v.embedding AS DOUBLE[]) AS e, CAST(x.asked_at AS DATE) - 7 AS bound
           FROM question_vectors v JOIN questions x USING (question_id)),
a AS (SELECT url, published_date, CAST(embedding AS DOUBLE[]) AS e FROM article_vectors WHERE published_date IS NOT NULL),
s AS (
  SELECT q.question_id, a.url,
    CASE WHEN sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(a.e, a.e)) = 0 THEN 0.0
         ELSE list_dot_product(q.e, a.e) / (sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(a.e, a.e))) END AS cosine
  FROM q JOIN a ON a.published_date >= q.bound)
SELECT question_id, CAST(rank AS INTEGER) AS rank, url, cosine
FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(cosine, 9) DESC, url ASC) AS rank FROM s)
WHERE rank <= 5
