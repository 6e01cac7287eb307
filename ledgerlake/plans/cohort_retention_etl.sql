-- Cohort retention over the loaded ETL star, customers as (id, country) keys.
WITH active AS (
    SELECT DISTINCT customer_key, year(full_date) * 12 + month(full_date) AS mi
    FROM ({etl_star}) WHERE transaction_type = 'SALE' AND customer_key <> -1
),
first_month AS (SELECT customer_key, min(mi) AS ci FROM active GROUP BY 1),
cells AS (
    SELECT f.ci, a.mi - f.ci AS month_number, count(*) AS jumlah_aktif
    FROM active a JOIN first_month f USING (customer_key) GROUP BY 1, 2
),
sized AS (SELECT *, first_value(jumlah_aktif) OVER (PARTITION BY ci ORDER BY month_number) AS ukuran_cohort FROM cells)
SELECT make_date(CAST((ci - 1) // 12 AS INTEGER), CAST((ci - 1) % 12 + 1 AS INTEGER), 1) AS cohort_month,
    CAST(month_number AS INTEGER) AS month_number, jumlah_aktif, ukuran_cohort,
    CAST(CAST((jumlah_aktif * 1000 * 2 + ukuran_cohort) // (2 * ukuran_cohort) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(4, 1)) AS retention_pct
FROM sized
