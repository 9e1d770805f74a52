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
SELECT s.date, s.fiscal_year, s.customer_code, s.product_code, s.sold_quantity, g.gross_price,
       CAST(round(g.gross_price * s.sold_quantity, 2) AS DECIMAL(18,2)) AS gross_price_total,
       pre.pre_invoice_discount_pct,
       CAST(round(g.gross_price * s.sold_quantity, 2) AS DECIMAL(20,2)) * CAST(1 - pre.pre_invoice_discount_pct AS DECIMAL(6,4)) AS net_invoice_sales,
       po.discounts_pct, po.other_deductions_pct,
       CAST(po.discounts_pct + po.other_deductions_pct AS DECIMAL(6,4)) AS post_inv_dis_pct
FROM clean s
JOIN dim_product p ON p.product_code = s.product_code
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
JOIN fact_pre_invoice_deductions pre ON pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year
JOIN fact_post_invoice_deductions po
  ON po.date = s.date AND po.customer_code = s.customer_code AND po.product_code = s.product_code
