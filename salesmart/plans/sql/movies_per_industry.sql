SELECT min(industry) AS industry, count(*) AS movie_count FROM movies GROUP BY lower(strip_accents(industry))
