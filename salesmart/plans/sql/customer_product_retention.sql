WITH latest AS (
    SELECT date, customer_code, product_code, sold_quantity
    FROM fact_sales_monthly
    WHERE sold_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, customer_code, product_code ORDER BY loaded_at DESC, sold_quantity DESC) = 1
), cutoff AS (
    SELECT max(year(date) * 12 + month(date)) - 12 AS m FROM fact_sales_monthly
), pairs AS (
    SELECT customer_code, product_code, min(year(date) * 12 + month(date)) AS first, max(year(date) * 12 + month(date)) AS last
    FROM latest WHERE sold_quantity > 0 GROUP BY ALL
), spans AS (
    SELECT lower(strip_accents(division)) AS fold, least(last, m) - first AS months, last <= m AS gone
    FROM pairs JOIN dim_product USING (product_code), cutoff
    WHERE first <= m
), lost AS (
    SELECT fold, months, count(*) AS dropped FROM spans WHERE gone GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM spans s WHERE s.fold = lost.fold AND s.months >= lost.months) AS at_risk FROM lost
)
SELECT (SELECT min(division) FROM dim_product WHERE lower(strip_accents(division)) = fold) AS division, months::INT AS months, at_risk, dropped,
       product(1 - dropped / at_risk) OVER (PARTITION BY fold ORDER BY months) AS survival
FROM counted
