-- Every calendar day with its SALE invoices, lines and revenue.
WITH cal AS ({dim_date_observed}),
f AS ({fact_sales_etl}),
d AS (
    SELECT date_key, count(DISTINCT invoice_no) AS invoices, count(*) AS lines,
        CAST(sum(CAST(revenue AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS revenue
    FROM f WHERE transaction_type = 'SALE' AND date_key IS NOT NULL GROUP BY 1
)
SELECT cal.date_key, cal.full_date, cal.day_name, cal.is_weekend,
    coalesce(d.invoices, 0) AS invoices, coalesce(d.lines, 0) AS lines,
    coalesce(d.revenue, CAST(0 AS DECIMAL(28, 2))) AS revenue
FROM cal LEFT JOIN d USING (date_key)
