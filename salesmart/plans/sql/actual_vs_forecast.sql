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
SELECT DISTINCT f.date, f.fiscal_year, f.product_code, f.customer_code, s.sold_quantity, f.forecast_quantity
FROM clean s
FULL OUTER JOIN fact_forecast_monthly f
  ON f.date = s.date AND f.customer_code = s.customer_code AND f.product_code = s.product_code
