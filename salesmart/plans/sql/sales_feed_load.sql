WITH valid AS (
    SELECT f.* FROM fact_sales_monthly f
    WHERE f.sold_quantity IS NOT NULL AND day(f.date) = 1
      AND f.customer_code IN (SELECT customer_code FROM dim_customer)
      AND f.product_code IN (SELECT product_code FROM dim_product)
)
SELECT date, product_code, customer_code, sold_quantity, loaded_at,
       CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
FROM (
    SELECT *, row_number() OVER (PARTITION BY date, customer_code, product_code
                                 ORDER BY loaded_at DESC, sold_quantity DESC) AS rn
    FROM valid
) AS ranked
WHERE rn = 1
