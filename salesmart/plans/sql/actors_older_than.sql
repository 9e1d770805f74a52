SELECT name, CAST(2024 - birth_year AS INTEGER) AS age FROM actors WHERE 2024 - birth_year > 65
