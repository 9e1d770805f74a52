SELECT movie_id, title, industry, release_year, imdb_rating, studio, language_id FROM movies WHERE imdb_rating > ALL (SELECT imdb_rating FROM movies WHERE lower(strip_accents(studio)) = 'silver arc pictures')
