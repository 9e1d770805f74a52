SELECT min(a.name) AS name, string_agg(m.title, ' | ' ORDER BY m.title) AS movies_name,
       count(m.title) AS movies_count
FROM movie_actor ma JOIN actors a ON a.actor_id = ma.actor_id JOIN movies m ON m.movie_id = ma.movie_id
GROUP BY lower(strip_accents(a.name)) ORDER BY movies_count DESC
