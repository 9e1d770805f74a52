SELECT movie_id, title, industry, release_year, imdb_rating, studio, language_id FROM movies WHERE release_year IN (2018, 2019, 2020)
