-- Monthly SALE lines and revenue of both profiles side by side.
WITH e AS (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, count(*) AS etl_lines,
        CAST(sum(CAST(revenue AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS etl_revenue
    FROM ({stage_etl}) WHERE transaction_type = 'SALE' AND invoice_date IS NOT NULL GROUP BY 1
),
w AS (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, count(*) AS warehouse_lines,
        CAST(sum(revenue) AS DECIMAL(28, 2)) AS warehouse_revenue
    FROM ({stage_warehouse}) WHERE transaction_type = 'SALE' AND invoice_date IS NOT NULL GROUP BY 1
)
SELECT year_month,
    coalesce(etl_lines, 0) AS etl_lines, coalesce(warehouse_lines, 0) AS warehouse_lines,
    coalesce(etl_revenue, CAST(0 AS DECIMAL(28, 2))) AS etl_revenue,
    coalesce(warehouse_revenue, CAST(0 AS DECIMAL(28, 2))) AS warehouse_revenue,
    CAST(coalesce(warehouse_revenue, 0) - coalesce(etl_revenue, 0) AS DECIMAL(28, 2)) AS difference
FROM e FULL JOIN w USING (year_month)
