WITH latest AS (
    SELECT date, customer_code, product_code, sold_quantity, year(date + INTERVAL 4 MONTH)::INT AS fiscal_year
    FROM fact_sales_monthly
    WHERE sold_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, customer_code, product_code ORDER BY loaded_at DESC, sold_quantity DESC) = 1
), lines AS (
    SELECT l.product_code, l.fiscal_year, l.sold_quantity,
           round(g.gross_price * l.sold_quantity, 2)::DECIMAL(18,2) * (1 - r.pre_invoice_discount_pct)::DECIMAL(6,4)
             * (1 - d.discounts_pct - d.other_deductions_pct)::DECIMAL(7,4) AS net,
           m.manufacturing_cost * l.sold_quantity AS cost
    FROM latest l
    JOIN dim_customer USING (customer_code)
    JOIN dim_product USING (product_code)
    JOIN fact_gross_price g USING (product_code, fiscal_year)
    JOIN fact_manufacturing_cost m USING (product_code, fiscal_year)
    JOIN fact_pre_invoice_deductions r USING (customer_code, fiscal_year)
    JOIN fact_post_invoice_deductions d USING (date, customer_code, product_code)
), totals AS (
    SELECT product_code, fiscal_year, sum(sold_quantity)::BIGINT AS sold_quantity,
           round(sum(net), 2)::DECIMAL(38,2) AS net_sales, round(sum(cost), 2)::DECIMAL(38,2) AS total_cost
    FROM lines GROUP BY ALL
)
SELECT *, net_sales - total_cost AS gross_margin,
       (net_sales - total_cost)::DOUBLE * 100 / nullif(net_sales, 0)::DOUBLE AS gross_margin_pct
FROM totals
