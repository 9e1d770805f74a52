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
SELECT min(c.market) AS market, CAST(sum(s.sold_quantity) AS BIGINT) AS total_qty
FROM clean s JOIN dim_customer c ON c.customer_code = s.customer_code
WHERE s.fiscal_year = 2021 AND lower(strip_accents(c.market)) = 'india'
HAVING count(*) > 0
