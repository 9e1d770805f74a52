SELECT release_year, count(*) AS cnt FROM movies GROUP BY release_year HAVING count(*) > 2 ORDER BY cnt DESC
