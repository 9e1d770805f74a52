SELECT name AS actor_name, CAST(2024 - birth_year AS INTEGER) AS age FROM actors WHERE 2024 - birth_year BETWEEN 65 AND 85
