SELECT m.movie_id, m.title, l.name FROM movies m JOIN languages l ON l.language_id = m.language_id WHERE lower(strip_accents(l.name)) = 'telugu'
