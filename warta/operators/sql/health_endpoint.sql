SELECT 'ok' AS status, CAST(count(*) AS BIGINT) AS total_documents FROM article_vectors
