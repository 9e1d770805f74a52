SELECT movie_id, title, release_year FROM movies WHERE release_year IN ((SELECT max(release_year) FROM movies), (SELECT min(release_year) FROM movies)) ORDER BY release_year DESC
