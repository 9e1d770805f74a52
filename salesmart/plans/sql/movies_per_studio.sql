SELECT min(studio) AS studio, count(*) AS no_of_movies FROM movies GROUP BY lower(strip_accents(studio)) ORDER BY no_of_movies DESC
