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
full_join AS (
    SELECT coalesce(f.date, s.date) AS date,
           coalesce(f.fiscal_year, CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER)) AS fiscal_year,
           coalesce(f.product_code, s.product_code) AS product_code,
           coalesce(f.customer_code, s.customer_code) AS customer_code,
           s.sold_quantity, f.forecast_quantity
    FROM clean s
    FULL OUTER JOIN fact_forecast_monthly f
      ON f.date = s.date AND f.customer_code = s.customer_code AND f.product_code = s.product_code
)
SELECT customer_code, fiscal_year,
       CAST(sum(coalesce(sold_quantity, 0)) AS BIGINT) AS sold_quantity,
       CAST(sum(coalesce(forecast_quantity, 0)) AS BIGINT) AS forecast_quantity,
       CAST(sum(coalesce(forecast_quantity, 0) - coalesce(sold_quantity, 0)) AS BIGINT) AS net_error,
       CAST(sum(abs(coalesce(forecast_quantity, 0) - coalesce(sold_quantity, 0))) AS BIGINT) AS abs_error,
       CASE WHEN sum(coalesce(forecast_quantity, 0)) <> 0 THEN
         greatest(0.0, 100.0 - CAST(sum(abs(coalesce(forecast_quantity, 0) - coalesce(sold_quantity, 0))) AS DOUBLE) * 100
                  / CAST(sum(coalesce(forecast_quantity, 0)) AS DOUBLE)) END AS forecast_accuracy_pct
FROM full_join GROUP BY customer_code, fiscal_year
