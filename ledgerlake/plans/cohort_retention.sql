-- Monthly cohorts of known customers by first SALE month, and their activity.
WITH fact AS ({fact_sales_warehouse}),
active AS (
    SELECT DISTINCT customer_key, year(invoice_date) * 12 + month(invoice_date) AS mi
    FROM fact
    WHERE transaction_type = 'SALE' AND customer_key <> 'UNKNOWN' AND invoice_date IS NOT NULL
),
first_month AS (SELECT customer_key, min(mi) AS ci FROM active GROUP BY 1),
cells AS (
    SELECT f.ci, a.mi - f.ci AS month_number, count(*) AS active_customers
    FROM active a JOIN first_month f USING (customer_key)
    GROUP BY 1, 2
),
sized AS (
    SELECT *, first_value(active_customers) OVER (PARTITION BY ci ORDER BY month_number) AS cohort_size FROM cells
)
SELECT
    make_date(CAST((ci - 1) // 12 AS INTEGER), CAST((ci - 1) % 12 + 1 AS INTEGER), 1) AS cohort_month,
    CAST(month_number AS INTEGER) AS month_number,
    active_customers,
    cohort_size,
    CAST(CAST((active_customers * 1000 * 2 + cohort_size) // (2 * cohort_size) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(4, 1)) AS retention_pct
FROM sized
