SELECT min(title) AS title FROM movies WHERE imdb_rating >= 9 GROUP BY lower(strip_accents(title))
