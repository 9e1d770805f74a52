SELECT m.movie_id, m.title, l.name FROM movies m LEFT JOIN languages l ON l.language_id = m.language_id
