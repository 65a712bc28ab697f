SELECT id, source, title, url, summary, published_date, language, created_at FROM fact_articles
