SELECT movie_id, title, industry, release_year, imdb_rating, studio, language_id, row_number() OVER (ORDER BY imdb_rating ASC NULLS FIRST, movie_id ASC) AS position FROM movies
