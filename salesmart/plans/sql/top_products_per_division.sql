WITH clean AS (
    SELECT date, product_code, customer_code, sold_quantity, loaded_at,
           CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
    FROM (
        SELECT *, row_number() OVER (PARTITION BY date, customer_code, product_code
                                     ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
        FROM fact_sales_monthly
        WHERE sold_quantity IS NOT NULL
    ) AS ranked
    WHERE rn = 1
),
g AS (
    SELECT min(p.division) AS division, min(p.product) AS product, CAST(sum(s.sold_quantity) AS BIGINT) AS total_qty
    FROM clean s JOIN dim_product p ON p.product_code = s.product_code
    WHERE s.fiscal_year = 2021
    GROUP BY lower(strip_accents(p.division)), lower(strip_accents(p.product))
),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY lower(strip_accents(division)) ORDER BY total_qty DESC) AS INTEGER) AS d_rank FROM g)
SELECT * FROM r WHERE d_rank <= 3
