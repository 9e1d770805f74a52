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
SELECT date, product_code, customer_code, sold_quantity, loaded_at FROM clean
WHERE customer_code = 70000008 AND fiscal_year = 2021 AND quarter(date + INTERVAL 4 MONTH) = 1
ORDER BY date
