-- Recency, frequency and monetary value per known customer over SALE lines.
SELECT
    customer_key,
    CAST(DATE '2011-12-10' - max(invoice_date) AS INTEGER) AS recency_days,
    count(DISTINCT invoice_no) AS frequency,
    CAST(sum(revenue) AS DECIMAL(28, 2)) AS monetary
FROM ({fact_sales_warehouse})
WHERE transaction_type = 'SALE' AND customer_key <> 'UNKNOWN'
GROUP BY 1
