-- Monthly SALE revenue and lines after streaming every raw line.
SELECT strftime(invoice_date, '%Y-%m') AS year_month, CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue, count(*) AS lines
FROM ({stage_warehouse})
WHERE transaction_type = 'SALE' AND invoice_date IS NOT NULL
GROUP BY 1
