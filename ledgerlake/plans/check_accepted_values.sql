-- Transaction types outside the five accepted values, in staging and in the fact.
SELECT 'stage_warehouse' AS model, transaction_type AS value, count(*) AS occurrences FROM ({stage_warehouse})
WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('SALE', 'CANCELLATION', 'SHIPPING', 'WRITE_OFF', 'ADJUSTMENT') GROUP BY 1, 2
UNION ALL
SELECT 'fact_sales_warehouse', transaction_type, count(*) FROM ({fact_sales_warehouse})
WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('SALE', 'CANCELLATION', 'SHIPPING', 'WRITE_OFF', 'ADJUSTMENT') GROUP BY 1, 2
