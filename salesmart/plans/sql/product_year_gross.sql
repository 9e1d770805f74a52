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
q AS (SELECT product_code, fiscal_year, CAST(sum(sold_quantity) AS BIGINT) AS total_qty FROM clean GROUP BY 1, 2)
SELECT g.product_code, g.fiscal_year, g.gross_price, q.total_qty,
       CAST(g.gross_price AS DOUBLE) / CAST(nullif(q.total_qty, 0) AS DOUBLE) AS gross_price_per_item,
       CAST(g.gross_price * q.total_qty AS DECIMAL(38,4)) AS total_gross_price
FROM fact_gross_price g JOIN q ON q.product_code = g.product_code AND q.fiscal_year = g.fiscal_year
