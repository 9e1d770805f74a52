SELECT min(m.title) AS title, string_agg(a.name, ' | ' ORDER BY a.name) AS actors_name
FROM movie_actor ma JOIN movies m ON m.movie_id = ma.movie_id JOIN actors a ON a.actor_id = ma.actor_id
GROUP BY lower(strip_accents(m.title))
