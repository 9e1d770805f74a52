WITH versions AS (
    SELECT date, sold_quantity,
           row_number() OVER (PARTITION BY date, customer_code, product_code ORDER BY loaded_at DESC, sold_quantity DESC) AS from_last,
           first_value(sold_quantity) OVER (PARTITION BY date, customer_code, product_code ORDER BY loaded_at, sold_quantity DESC) AS reported
    FROM fact_sales_monthly
    WHERE sold_quantity IS NOT NULL
)
SELECT date, count(*) AS sales_count, count(*) FILTER (sold_quantity <> reported) AS corrected_count,
       sum(reported)::BIGINT AS first_quantity, sum(sold_quantity)::BIGINT AS final_quantity,
       (sum(sold_quantity) - sum(reported))::BIGINT AS quantity_change
FROM versions WHERE from_last = 1 GROUP BY date
