SELECT movie_id, title, industry, release_year, imdb_rating, studio, language_id FROM movies WHERE imdb_rating * (SELECT count(imdb_rating) FROM movies) > (SELECT sum(imdb_rating) FROM movies)
