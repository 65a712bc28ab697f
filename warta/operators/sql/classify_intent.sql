WITH q AS (SELECT question_id, lower(replace(coalesce(query, ''), 'İ', 'i' || chr(775))) AS t FROM questions),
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
