SELECT date, count(*) AS row_count,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMPTZ)) > 30 * 86400000000) AS late_count,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMPTZ))) / 86400000000.0) AS INTEGER) AS max_delay_days
FROM fact_sales_monthly GROUP BY date
