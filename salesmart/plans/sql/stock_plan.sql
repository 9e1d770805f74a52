WITH latest AS (
    SELECT date, customer_code, product_code, sold_quantity
    FROM fact_sales_monthly
    WHERE sold_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, customer_code, product_code ORDER BY loaded_at DESC, sold_quantity DESC) = 1
), last AS (
    SELECT max(date) AS last_date FROM fact_sales_monthly
), sold AS (
    SELECT product_code, date, sum(sold_quantity) AS sold FROM latest GROUP BY ALL
), expected AS (
    SELECT product_code, date, sum(forecast_quantity) AS expected FROM fact_forecast_monthly GROUP BY ALL
), errors AS (
    SELECT product_code, sqrt(avg(power((coalesce(sold, 0) - coalesce(expected, 0))::DOUBLE, 2))) AS typical_error
    FROM sold FULL JOIN expected USING (product_code, date)
    WHERE date <= (SELECT last_date FROM last)
    GROUP BY product_code
)
SELECT product_code, date, expected::BIGINT AS forecast_quantity, 1.65::DOUBLE * typical_error AS safety_stock,
       expected + 1.65::DOUBLE * typical_error AS stock_target
FROM expected LEFT JOIN errors USING (product_code)
WHERE date > (SELECT last_date FROM last)
