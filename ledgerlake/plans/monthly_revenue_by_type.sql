-- Lines, units and revenue per month and transaction type.
SELECT strftime(invoice_date, '%Y-%m') AS year_month, transaction_type, count(*) AS lines,
    CAST(sum(quantity) AS BIGINT) AS quantity, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue
FROM ({fact_sales_warehouse})
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2
