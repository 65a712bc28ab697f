WITH fh AS (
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
),
ht AS (
  SELECT question_id,
    string_agg('[' || coalesce(source, '') || ' | ' || date || ' | score: ' || CAST(relevance_score + 0.0 AS VARCHAR) || ']' || chr(10)
               || 'Judul: ' || coalesce(title, '') || chr(10) || 'URL: ' || coalesce(url, ''), chr(10) || chr(10) ORDER BY rank) AS search5,
    string_agg('[' || coalesce(source, '') || ' | ' || date || ' | score: ' || CAST(relevance_score + 0.0 AS VARCHAR) || ']' || chr(10)
               || 'Judul: ' || coalesce(title, '') || chr(10) || 'URL: ' || coalesce(url, ''), chr(10) || chr(10) ORDER BY rank) FILTER (WHERE rank <= 3) AS search3,
    string_agg('- ' || coalesce(title, '') || ' (' || coalesce(source, '') || ', ' || date || ')', chr(10) ORDER BY rank) FILTER (WHERE rank <= 3) AS digest_lines,
    string_agg('[' || coalesce(source, '') || ' | ' || date || ']' || chr(10) || coalesce(snippet, title, ''), chr(10) || chr(10) ORDER BY rank) AS rag5
  FROM fh GROUP BY question_id),
qt AS (
  SELECT q.question_id, q.query, q.asked_at,
    coalesce(ht.search5, 'Tidak ada artikel yang relevan ditemukan.') AS search5,
    coalesce(ht.search3, 'Tidak ada artikel yang relevan ditemukan.') AS search3,
    CASE WHEN ht.digest_lines IS NULL THEN 'Tidak ada artikel yang relevan untuk diringkas.'
         ELSE 'Artikel terkait ''' || coalesce(q.query, '') || ''':' || chr(10) || ht.digest_lines END AS digest,
    coalesce(ht.rag5, '') AS rag5
  FROM questions q LEFT JOIN ht USING (question_id))
