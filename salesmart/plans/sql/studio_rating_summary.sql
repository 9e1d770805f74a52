SELECT min(studio) AS studio, count(*) AS cnt,
       CAST(round(CAST(sum(imdb_rating) AS DECIMAL(20,1)) / nullif(count(imdb_rating), 0), 2) AS DOUBLE) AS avg_rating
FROM movies WHERE studio <> '' GROUP BY lower(strip_accents(studio)) ORDER BY avg_rating DESC
