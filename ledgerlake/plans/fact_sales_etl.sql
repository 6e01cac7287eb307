-- Cleaned lines with product and customer surrogate keys looked up.
WITH s AS ({stage_etl}),
p AS ({dim_product_etl}),
c AS ({dim_customer_etl})
SELECT
    CAST(year(s.invoice_date) * 10000 + month(s.invoice_date) * 100 + day(s.invoice_date) AS INTEGER) AS date_key,
    p.product_key,
    CAST(coalesce(c.customer_key, -1) AS INTEGER) AS customer_key,
    s.invoice_no, s.quantity, s.unit_price, s.revenue, s.transaction_type
FROM s
LEFT JOIN p ON s.stock_code = p.stock_code
LEFT JOIN c ON c.customer_key <> -1 AND s.customer_id = c.customer_id AND s.country IS NOT DISTINCT FROM c.country
