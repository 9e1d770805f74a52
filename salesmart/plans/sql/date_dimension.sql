WITH span AS (
    SELECT CAST(date_trunc('month', min(date)) AS DATE) AS lo, CAST(date_trunc('month', max(date)) AS DATE) AS hi
    FROM fact_sales_monthly
),
months AS (
    SELECT CAST(m AS DATE) AS calendar_date FROM span, generate_series(lo, hi, INTERVAL 1 MONTH) AS t(m)
)
SELECT calendar_date, CAST(year(calendar_date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       'Q' || CAST(quarter(calendar_date + INTERVAL 4 MONTH) AS VARCHAR) AS fiscal_quarter
FROM months
