SELECT a.actor_id, a.name, count(*) AS cnt FROM movie_actor ma JOIN actors a ON a.actor_id = ma.actor_id GROUP BY a.actor_id, a.name ORDER BY cnt DESC
