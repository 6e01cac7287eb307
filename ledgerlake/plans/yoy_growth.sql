-- Each month's SALE revenue against the same month a year earlier, with partial months flagged.
WITH fact AS ({fact_sales_warehouse}),
months AS (
    SELECT year(invoice_date) AS y, month(invoice_date) AS m, sum(revenue) AS revenue,
        min(invoice_date) AS first_day, max(invoice_date) AS last_day
    FROM fact WHERE transaction_type = 'SALE' AND invoice_date IS NOT NULL GROUP BY 1, 2
),
bounds AS (SELECT min(first_day) AS lo, max(last_day) AS hi FROM months),
joined AS (
    SELECT cur.y, cur.m, cur.revenue, prev.revenue AS prev
    FROM months cur LEFT JOIN months prev ON prev.y = cur.y - 1 AND prev.m = cur.m
)
SELECT printf('%04d-%02d', y, m) AS year_month,
    CAST(revenue AS DECIMAL(28, 2)) AS revenue,
    CAST(prev AS DECIMAL(28, 2)) AS prev_year_revenue,
    {growth} AS yoy_growth_pct,
    make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), 1) < lo OR last_day(make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), 1)) > hi AS is_partial
FROM joined, bounds
