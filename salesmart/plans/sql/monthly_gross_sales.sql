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
SELECT s.date, CAST(sum(g.gross_price * s.sold_quantity) AS DECIMAL(38,4)) AS total_gross_price
FROM clean s JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
WHERE list_contains(string_split('70000008,70000011', ','), CAST(s.customer_code AS VARCHAR))
GROUP BY s.date
