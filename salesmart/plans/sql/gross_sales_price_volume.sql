WITH latest AS (
    SELECT product_code, sold_quantity, year(date + INTERVAL 4 MONTH)::INT AS fiscal_year
    FROM fact_sales_monthly
    WHERE sold_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, customer_code, product_code ORDER BY loaded_at DESC, sold_quantity DESC) = 1
), years AS (
    SELECT l.product_code, l.fiscal_year, min(p.division) AS division, min(g.gross_price) AS price, sum(l.sold_quantity)::BIGINT AS units
    FROM latest l
    JOIN dim_product p USING (product_code)
    JOIN fact_gross_price g USING (product_code, fiscal_year)
    GROUP BY ALL
), pairs AS (
    SELECT coalesce(a.division, b.division) AS division, coalesce(a.fiscal_year, b.fiscal_year + 1) AS fiscal_year,
           a.price, a.units, b.price AS price0, b.units AS units0
    FROM years a FULL JOIN years b ON a.product_code = b.product_code AND a.fiscal_year = b.fiscal_year + 1
)
SELECT min(division) AS division, fiscal_year, sum(price0 * units0)::DECIMAL(38,4) AS prev_gross_sales,
       coalesce(sum((units - units0) * price0), 0)::DECIMAL(38,4) AS volume_effect,
       coalesce(sum((price - price0) * units), 0)::DECIMAL(38,4) AS price_effect,
       coalesce(sum(price * units) FILTER (price0 IS NULL), 0)::DECIMAL(38,4) AS new_products,
       coalesce(-sum(price0 * units0) FILTER (price IS NULL), 0)::DECIMAL(38,4) AS discontinued_products,
       sum(price * units)::DECIMAL(38,4) AS gross_sales
FROM pairs
GROUP BY lower(strip_accents(division)), fiscal_year
HAVING count(price) > 0 AND count(price0) > 0
