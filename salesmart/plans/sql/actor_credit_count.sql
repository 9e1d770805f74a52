SELECT count(*) AS cnt FROM movie_actor WHERE actor_id = (SELECT min(actor_id) FROM actors)
