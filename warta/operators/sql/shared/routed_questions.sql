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
, ci AS (WITH q AS (SELECT question_id, lower(replace(coalesce(query, ''), 'İ', 'i' || chr(775))) AS t FROM questions),
s AS (SELECT question_id,
  CAST(contains(t,'tren') AS INT) + CAST(contains(t,'perkembangan') AS INT) + CAST(contains(t,'bulan ini') AS INT)
  + CAST(contains(t,'minggu ini') AS INT) + CAST(contains(t,'historis') AS INT) + CAST(contains(t,'pergerakan') AS INT)
  + CAST(contains(t,'naik') AS INT) + CAST(contains(t,'turun') AS INT) + CAST(contains(t,'fluktuasi') AS INT) AS trend_score,
  CAST(contains(t,'berita') AS INT) + CAST(contains(t,'terbaru') AS INT) + CAST(contains(t,'hari ini') AS INT)
  + CAST(contains(t,'update') AS INT) + CAST(contains(t,'info') AS INT) + CAST(contains(t,'kabar') AS INT)
  + CAST(contains(t,'laporan') AS INT) + CAST(contains(t,'rilis') AS INT) + CAST(contains(t,'pengumuman') AS INT) AS news_score,
  CAST(contains(t,'bandingkan') AS INT) + CAST(contains(t,'vs') AS INT) + CAST(contains(t,'versus') AS INT)
  + CAST(contains(t,'dibanding') AS INT) + CAST(contains(t,'lebih baik') AS INT) + CAST(contains(t,'lebih buruk') AS INT)
  + CAST(contains(t,'perbandingan') AS INT) AS comparative_score,
  CAST(contains(t,'apa') AS INT) + CAST(contains(t,'apa itu') AS INT) + CAST(contains(t,'jelaskan') AS INT)
  + CAST(contains(t,'definisi') AS INT) + CAST(contains(t,'maksud') AS INT) + CAST(contains(t,'artinya') AS INT)
  + CAST(contains(t,'bagaimana cara') AS INT) AS factual_score
  FROM q)
SELECT question_id,
  CASE WHEN trend_score + news_score + comparative_score + factual_score = 0 THEN 'factual_query'
       WHEN trend_score >= news_score AND trend_score >= comparative_score AND trend_score >= factual_score THEN 'trend_analysis'
       WHEN news_score >= comparative_score AND news_score >= factual_score THEN 'entity_news'
       WHEN comparative_score >= factual_score THEN 'comparative'
       ELSE 'factual_query' END AS intent,
  CAST(trend_score AS INTEGER) AS trend_score, CAST(news_score AS INTEGER) AS news_score,
  CAST(comparative_score AS INTEGER) AS comparative_score, CAST(factual_score AS INTEGER) AS factual_score
FROM s
),
f AS (SELECT published_date, lower(replace(coalesce(title, ''), 'İ', 'i' || chr(775))) AS t FROM fact_articles),
e(slug, name) AS (VALUES ('bank_indonesia', 'bank indonesia'), ('bi_rate', 'bi rate'), ('ihsg', 'ihsg'),
                         ('rupiah', 'rupiah'), ('inflasi', 'inflasi'), ('ojk', 'ojk')),
qe AS (
  SELECT question_id,
    CASE WHEN contains(t, 'ihsg') THEN 'IHSG' WHEN contains(t, 'rupiah') THEN 'rupiah'
         WHEN contains(t, 'inflasi') THEN 'inflasi' WHEN contains(t, 'bi rate') THEN 'BI rate'
         WHEN contains(t, 'ojk') THEN 'OJK' WHEN contains(t, 'bank indonesia') THEN 'Bank Indonesia'
         ELSE nullif(regexp_extract(query, '([^ \t\n\r]+)[ \t\n\r]*$', 1), '') END AS entity,
    CAST(asked_at AS DATE) AS as_of
  FROM (SELECT question_id, query, asked_at, lower(replace(query, 'İ', 'i' || chr(775))) AS t FROM questions)),
tr AS (
  SELECT qe.question_id, qe.entity, e.name,
    CASE WHEN e.name IS NULL THEN 0
         ELSE (SELECT coalesce(sum(CAST(contains(f.t, e.name) AS INTEGER)), 0) FROM f WHERE f.published_date >= qe.as_of - 7) END AS total
  FROM qe LEFT JOIN e ON replace(lower(qe.entity), ' ', '_') = e.slug),
ts AS (
  SELECT question_id, 'Dalam 7 hari terakhir, ''' || coalesce(entity, '') || ''' disebut ' || CAST(total AS VARCHAR)
    || ' kali. Tren: ' || CASE WHEN name IS NOT NULL AND total > 2 THEN 'meningkat' ELSE 'menurun' END || '.' AS sentence
  FROM tr),
rq AS (
  SELECT qt.question_id, qt.query, ci.intent,
    CASE ci.intent WHEN 'trend_analysis' THEN ts.sentence
                   WHEN 'entity_news' THEN qt.search5
                   WHEN 'comparative' THEN qt.search3 || chr(10) || chr(10) || qt.digest
                   ELSE qt.digest END AS context
  FROM qt JOIN ci USING (question_id) JOIN ts USING (question_id))
