-- Raw lines counted by ETL type against warehouse type.
SELECT
    CASE
        WHEN invoice_no LIKE 'A%' OR upper(stock_code) IN ('B', 'BANK CHARGES', 'AMAZONFEE') THEN 'ADJUSTMENT'
        WHEN invoice_no LIKE 'C%' THEN 'CANCELLATION'
        WHEN quantity < 0 THEN 'WRITE_OFF'
        WHEN upper(stock_code) IN ('POST', 'DOT', 'C2') THEN 'SHIPPING'
        ELSE 'SALE'
    END AS etl_type,
    transaction_type AS warehouse_type,
    count(*) AS lines,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue
FROM ({stage_warehouse})
GROUP BY 1, 2
