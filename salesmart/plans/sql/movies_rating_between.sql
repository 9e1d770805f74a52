SELECT movie_id, title, industry, release_year, imdb_rating, studio, language_id FROM movies WHERE imdb_rating BETWEEN 7 AND 9
