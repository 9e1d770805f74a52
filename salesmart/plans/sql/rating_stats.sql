SELECT CAST(round(CAST(sum(imdb_rating) AS DECIMAL(20,1)) / nullif(count(imdb_rating), 0), 2) AS DOUBLE) AS avg_rating,
       max(imdb_rating) AS max_rating, min(imdb_rating) AS min_rating
FROM movies
