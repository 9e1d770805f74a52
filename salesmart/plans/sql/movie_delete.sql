SELECT movie_id, title, industry, release_year, imdb_rating, studio, language_id FROM movies WHERE movie_id IS NULL OR movie_id <> 100141
