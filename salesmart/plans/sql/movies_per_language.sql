SELECT min(l.name) AS name, count(*) AS movie_count
FROM movies m LEFT JOIN languages l ON l.language_id = m.language_id
GROUP BY lower(strip_accents(l.name))
