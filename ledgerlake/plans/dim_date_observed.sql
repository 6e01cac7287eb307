-- Every day from the first to the last invoice day of the cleaned lines.
WITH b AS (SELECT min(CAST(invoice_date AS DATE)) AS lo, max(CAST(invoice_date AS DATE)) AS hi FROM ({stage_etl})),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT
    CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
    full_date,
    CAST(year(full_date) AS SMALLINT) AS year,
    CAST(quarter(full_date) AS SMALLINT) AS quarter,
    CAST(month(full_date) AS SMALLINT) AS month,
    strftime(full_date, '%B') AS month_name,
    CAST(day(full_date) AS SMALLINT) AS day_of_month,
    CAST(isodow(full_date) AS SMALLINT) AS day_of_week,
    strftime(full_date, '%A') AS day_name,
    isodow(full_date) IN (6, 7) AS is_weekend,
    CAST(week(full_date) AS SMALLINT) AS week_of_year
FROM d
