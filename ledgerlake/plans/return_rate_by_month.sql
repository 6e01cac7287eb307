-- Monthly sales, cancelled revenue and return rate.
WITH m AS (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month,
        CAST(coalesce(sum(revenue) FILTER (WHERE transaction_type = 'SALE'), 0) AS DECIMAL(28, 2)) AS sales_revenue,
        CAST(-coalesce(sum(revenue) FILTER (WHERE transaction_type = 'CANCELLATION'), 0) AS DECIMAL(28, 2)) AS cancelled_revenue
    FROM ({fact_sales_warehouse})
    WHERE invoice_date IS NOT NULL AND transaction_type IN ('SALE', 'CANCELLATION')
    GROUP BY 1
)
SELECT year_month, sales_revenue, cancelled_revenue, {return_rate} AS return_rate_pct FROM m
