SELECT * FROM raw_articles WHERE title IS NOT NULL AND length(title) > 10
