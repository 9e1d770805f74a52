WITH numbered AS (
    SELECT *, year(date + INTERVAL 4 MONTH)::INT AS fiscal_year,
           row_number() OVER (PARTITION BY date, customer_code, product_code, sold_quantity, loaded_at) AS copy
    FROM fact_sales_monthly
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date, customer_code, product_code
                                 ORDER BY copy > 1, sold_quantity IS NULL, loaded_at DESC, sold_quantity DESC) AS version
    FROM numbered
)
SELECT s.fiscal_year,
       CASE WHEN s.copy > 1 THEN 'repeat'
            WHEN s.sold_quantity IS NULL THEN 'no_quantity'
            WHEN s.version > 1 THEN 'superseded'
            WHEN c.customer_code IS NULL THEN 'unknown_customer'
            WHEN p.product_code IS NULL THEN 'unknown_product'
            WHEN g.product_code IS NULL THEN 'no_price'
            WHEN r.customer_code IS NULL THEN 'no_pre_invoice'
            WHEN d.customer_code IS NULL THEN 'no_post_invoice'
            ELSE 'net_sales' END AS outcome,
       count(*) AS row_count, sum(s.sold_quantity)::BIGINT AS sold_quantity
FROM ranked s
LEFT JOIN dim_customer c ON c.customer_code = s.customer_code
LEFT JOIN dim_product p ON p.product_code = s.product_code
LEFT JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
LEFT JOIN fact_pre_invoice_deductions r ON r.customer_code = s.customer_code AND r.fiscal_year = s.fiscal_year
LEFT JOIN fact_post_invoice_deductions d
  ON d.date = s.date AND d.customer_code = s.customer_code AND d.product_code = s.product_code
GROUP BY 1, 2
