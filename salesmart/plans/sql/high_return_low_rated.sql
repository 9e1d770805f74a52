WITH x AS (
    SELECT movie_id, revenue, budget, CAST(revenue - budget AS DOUBLE) * 100 / CAST(nullif(budget, 0) AS DOUBLE) AS pct_profit
    FROM financials
),
y AS (SELECT * FROM movies WHERE imdb_rating * (SELECT count(imdb_rating) FROM movies) < (SELECT sum(imdb_rating) FROM movies))
SELECT x.movie_id, x.pct_profit, y.title, y.imdb_rating
FROM x JOIN y ON x.movie_id = y.movie_id
WHERE budget > 0 AND (revenue - budget) * 100 >= budget * 500
