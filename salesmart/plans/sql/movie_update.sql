SELECT movie_id, title,
       CASE WHEN movie_id = 100143 THEN 'Eastvale' ELSE industry END AS industry,
       release_year, imdb_rating,
       CASE WHEN movie_id = 100143 THEN 'Kite Hill Films' ELSE studio END AS studio,
       language_id
FROM movies
