WITH latest AS (
    SELECT date, customer_code, product_code, sold_quantity
    FROM fact_sales_monthly
    WHERE sold_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, customer_code, product_code ORDER BY loaded_at DESC, sold_quantity DESC) = 1
), totals AS (
    SELECT min(p.division) AS division, year(l.date + INTERVAL 4 MONTH)::INT AS fiscal_year,
           sum(greatest(l.sold_quantity, 0))::BIGINT AS sold_quantity, sum(greatest(-l.sold_quantity, 0))::BIGINT AS returned_quantity
    FROM latest l JOIN dim_product p USING (product_code)
    GROUP BY lower(strip_accents(p.division)), 2
)
SELECT *, returned_quantity * 100.0::DOUBLE / nullif(sold_quantity, 0) AS return_rate_pct FROM totals
