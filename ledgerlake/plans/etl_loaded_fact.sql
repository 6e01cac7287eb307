-- The loaded ETL fact without its row numbers: cleaned lines with surrogate keys,
-- narrowed to the stored types, price rounded to cents with halves away from zero.
SELECT date_key, product_key, customer_key, invoice_no,
    TRY_CAST(quantity AS INTEGER) AS quantity,
    TRY_CAST(round(CASE WHEN NOT isnan(unit_price) THEN CAST(unit_price AS DECIMAL(38, 9)) END, 2) AS DECIMAL(10, 2)) AS unit_price,
    TRY_CAST(revenue AS DECIMAL(12, 2)) AS revenue,
    transaction_type
FROM ({fact_sales_etl})
