SELECT movie_id, title, industry, release_year, imdb_rating, studio, language_id FROM movies
UNION ALL
SELECT coalesce((SELECT max(movie_id) FROM movies), 0) + 1, 'Northern Tide 2', 'Westcoast', NULL, NULL, NULL, 2
