SELECT url, 'passage: ' || coalesce(title, '') || '. ' || coalesce(summary, '') AS passage,
  coalesce(source, '') AS source, published_date, coalesce(title, '') AS title
FROM fact_articles WHERE url IS NOT NULL
