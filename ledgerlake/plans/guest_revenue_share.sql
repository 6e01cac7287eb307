-- Monthly SALE lines and revenue, the guests' part and their revenue share.
WITH m AS (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month,
        count(*) AS lines,
        count(*) FILTER (WHERE customer_key = 'UNKNOWN') AS guest_lines,
        CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue,
        CAST(coalesce(sum(revenue) FILTER (WHERE customer_key = 'UNKNOWN'), 0) AS DECIMAL(28, 2)) AS guest_revenue
    FROM ({fact_sales_warehouse})
    WHERE transaction_type = 'SALE' AND invoice_date IS NOT NULL
    GROUP BY 1
)
SELECT year_month, lines, guest_lines, revenue, guest_revenue, {guest_share} AS guest_share_pct FROM m
