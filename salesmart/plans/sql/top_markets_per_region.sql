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
lines AS (
    SELECT c.market, c.region, s.fiscal_year,
           CAST(round(g.gross_price * s.sold_quantity, 2) AS DECIMAL(18,2)) AS gross_price_total
    FROM clean s
    JOIN dim_customer c ON c.customer_code = s.customer_code
    JOIN dim_product p ON p.product_code = s.product_code
    JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
    WHERE s.fiscal_year = 2021
),
g AS (
    SELECT min(market) AS market, min(region) AS region, fiscal_year,
           CAST(round(sum(gross_price_total) / 1000000, 2) AS DECIMAL(38,2)) AS total_gross_price
    FROM lines GROUP BY lower(strip_accents(market)), lower(strip_accents(region)), fiscal_year
),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY lower(strip_accents(region)) ORDER BY total_gross_price DESC) AS INTEGER) AS d_rank FROM g)
SELECT * FROM r WHERE d_rank <= 2
