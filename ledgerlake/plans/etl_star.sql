-- Loaded ETL fact rows (cleaned lines with surrogate keys) joined to the observed calendar.
WITH f AS ({fact_sales_etl}),
cal AS ({dim_date_observed})
SELECT f.customer_key, f.invoice_no, f.transaction_type,
    CAST(f.revenue AS DECIMAL(12, 2)) AS revenue, cal.full_date, cal.year, cal.month
FROM f JOIN cal ON f.date_key = cal.date_key
