SELECT m.movie_id, m.title, f.budget, f.revenue, f.currency, f.unit,
       CAST(round(CASE WHEN lower(strip_accents(unit)) IN ('thousand', 'thousands') THEN (f.revenue - f.budget) / 1000
                       WHEN lower(strip_accents(unit)) IN ('billion', 'billions') THEN (f.revenue - f.budget) * 1000
                       ELSE f.revenue - f.budget END, 2) AS DECIMAL(20,2)) AS profit
FROM movies m JOIN financials f ON f.movie_id = m.movie_id
