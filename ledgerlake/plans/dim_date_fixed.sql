-- Every day of the fixed warehouse calendar with its attributes.
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2009-12-01', DATE '2011-12-31', INTERVAL 1 DAY)) AS DATE) AS full_date)
SELECT
    CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
    full_date,
    CAST(year(full_date) AS INTEGER) AS year,
    CAST(quarter(full_date) AS INTEGER) AS quarter,
    CAST(month(full_date) AS INTEGER) AS month,
    strftime(full_date, '%B') AS month_name,
    CAST(day(full_date) AS INTEGER) AS day_of_month,
    strftime(full_date, '%A') AS day_name,
    isodow(full_date) IN (6, 7) AS is_weekend
FROM d
