-- Per known customer: purchase span, invoices, lines, sales, returns and countries.
SELECT
    customer_id,
    min(invoice_date) FILTER (WHERE transaction_type = 'SALE') AS first_purchase,
    max(invoice_date) FILTER (WHERE transaction_type = 'SALE') AS last_purchase,
    count(DISTINCT invoice_no) FILTER (WHERE transaction_type = 'SALE') AS sale_invoices,
    count(*) AS lines,
    CAST(coalesce(sum(revenue) FILTER (WHERE transaction_type = 'SALE'), 0) AS DECIMAL(28, 2)) AS sales_revenue,
    CAST(coalesce(sum(revenue) FILTER (WHERE transaction_type = 'CANCELLATION'), 0) AS DECIMAL(28, 2)) AS returns_revenue,
    count(DISTINCT country) AS countries
FROM ({stage_warehouse})
WHERE customer_id IS NOT NULL
GROUP BY 1
