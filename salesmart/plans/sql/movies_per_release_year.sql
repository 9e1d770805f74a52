SELECT release_year, count(*) AS cnt FROM movies GROUP BY release_year ORDER BY release_year DESC
