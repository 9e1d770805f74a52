SELECT *, CAST(CASE WHEN lower(strip_accents(unit)) IN ('billion', 'billions') THEN revenue * 1000
                 WHEN lower(strip_accents(unit)) IN ('thousand', 'thousands') THEN revenue / 1000
                 ELSE revenue END AS DECIMAL(20,5)) AS revenue_millions
FROM financials
