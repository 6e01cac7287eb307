-- Monthly SALE revenue, previous month's revenue and growth percent.
WITH fact AS ({fact_sales_warehouse}),
months AS (
    SELECT year(invoice_date) AS y, month(invoice_date) AS m, sum(revenue) AS revenue
    FROM fact
    WHERE transaction_type = 'SALE' AND invoice_date IS NOT NULL
    GROUP BY 1, 2
),
lagged AS (SELECT *, lag(revenue) OVER (ORDER BY y, m) AS prev FROM months)
SELECT
    printf('%04d-%02d', y, m) AS year_month,
    CAST(y AS INTEGER) AS year,
    CAST(m AS INTEGER) AS month,
    CAST(revenue AS DECIMAL(28, 2)) AS revenue,
    CAST(prev AS DECIMAL(28, 2)) AS prev_month_revenue,
    {growth} AS mom_growth_pct
FROM lagged
