-- One row per invoice with customer, time, lines, units, value and type count.
SELECT
    invoice_no,
    min(customer_id) AS customer_id,
    min(invoice_ts) AS invoice_ts,
    count(*) AS lines,
    CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS total,
    count(DISTINCT transaction_type) AS types
FROM ({stage_warehouse})
GROUP BY 1
