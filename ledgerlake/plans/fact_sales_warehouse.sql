-- Warehouse fact over the staged lines.
SELECT
    invoice_no,
    CAST(year(invoice_date) * 10000 + month(invoice_date) * 100 + day(invoice_date) AS INTEGER) AS date_key,
    coalesce(md5(stock_code), repeat('-', 32)) AS product_key,
    coalesce(md5(CAST(customer_id AS VARCHAR)), 'UNKNOWN') AS customer_key,
    invoice_date,
    transaction_type,
    quantity,
    unit_price,
    revenue
FROM ({stage_warehouse})
