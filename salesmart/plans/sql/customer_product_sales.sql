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
)
SELECT s.date, s.product_code, p.product, p.variant, s.sold_quantity, g.gross_price,
       CAST(round(g.gross_price * s.sold_quantity, 2) AS DECIMAL(18,2)) AS gross_price_total
FROM clean s
JOIN dim_product p ON p.product_code = s.product_code
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
WHERE s.customer_code = 70000008 AND s.fiscal_year = 2021
