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
SELECT q.product_code, q.fiscal_year, q.total_qty, g.gross_price,
       CAST(CAST(round(q.total_qty * g.gross_price, 2) AS DECIMAL(30,2)) / 1000000 AS DECIMAL(38,8)) AS gross_sales
FROM q JOIN fact_gross_price g ON q.product_code = g.product_code AND q.fiscal_year = g.fiscal_year
ORDER BY gross_sales DESC
