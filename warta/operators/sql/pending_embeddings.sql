SELECT id, url, published_date FROM fact_articles f
WHERE url IS NOT NULL AND NOT EXISTS (SELECT 1 FROM article_vectors v WHERE v.url = f.url)
