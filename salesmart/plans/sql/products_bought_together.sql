WITH items AS (
    SELECT customer_code, date, product_code
    FROM (
        SELECT *
        FROM fact_sales_monthly
        WHERE sold_quantity IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY date, customer_code, product_code ORDER BY loaded_at DESC, sold_quantity DESC) = 1
    )
    WHERE sold_quantity > 0
), products AS (
    SELECT product_code, count(*) AS n FROM items GROUP BY ALL
), baskets AS (
    SELECT count(*) AS total FROM (SELECT DISTINCT customer_code, date FROM items)
), pairs AS (
    SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS basket_count
    FROM items a JOIN items b USING (customer_code, date)
    WHERE a.product_code < b.product_code
    GROUP BY ALL
)
SELECT product_a, product_b, basket_count, basket_count::DOUBLE / total AS support,
       basket_count::DOUBLE / a.n AS confidence_a_b, basket_count::DOUBLE / b.n AS confidence_b_a,
       basket_count::DOUBLE / a.n / (b.n::DOUBLE / total) AS lift
FROM pairs
JOIN products a ON a.product_code = product_a
JOIN products b ON b.product_code = product_b
CROSS JOIN baskets
WHERE basket_count * 1000 >= total * 2
