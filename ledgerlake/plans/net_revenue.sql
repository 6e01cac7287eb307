-- Sales plus shipping minus cancellations over every line.
SELECT CAST(coalesce(sum(revenue) FILTER (WHERE transaction_type IN ('SALE', 'SHIPPING', 'CANCELLATION')), 0) AS DECIMAL(28, 2)) AS net_revenue
FROM ({fact_sales_warehouse})
