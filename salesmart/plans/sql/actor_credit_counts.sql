SELECT a.actor_id, a.name, (SELECT count(*) FROM movie_actor ma WHERE ma.actor_id = a.actor_id) AS cnt FROM actors a ORDER BY cnt DESC
