SELECT actor_id, name, birth_year, CAST(2024 - birth_year AS INTEGER) AS age FROM actors ORDER BY age DESC
