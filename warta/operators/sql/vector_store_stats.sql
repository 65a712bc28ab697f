SELECT 'financial_news' AS collection_name, CAST(count(*) AS BIGINT) AS total_documents FROM article_vectors
