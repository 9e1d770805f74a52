SELECT movie_id, title, industry, release_year, imdb_rating, studio, language_id FROM movies ORDER BY imdb_rating DESC NULLS LAST, movie_id ASC LIMIT 5
