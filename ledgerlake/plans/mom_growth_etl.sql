-- Monthly SALE revenue over the loaded ETL star, with the previous month and growth.
WITH months AS (
    SELECT year AS y, month AS m, sum(revenue) AS revenue FROM ({etl_star}) WHERE transaction_type = 'SALE' GROUP BY 1, 2
),
lagged AS (SELECT *, lag(revenue) OVER (ORDER BY y, m) AS prev FROM months)
SELECT CAST(y AS VARCHAR) || '-' || lpad(CAST(m AS VARCHAR), 2, '0') AS year_month,
    CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
    CAST(revenue AS DECIMAL(28, 2)) AS revenue, CAST(prev AS DECIMAL(28, 2)) AS revenue_bulan_lalu,
    {growth} AS mom_growth_pct
FROM lagged
