-- Lines, revenue and share of lines per transaction type.
WITH t AS (
    SELECT transaction_type, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue
    FROM ({stage_warehouse})
    GROUP BY 1
)
SELECT transaction_type, lines, revenue,
    CAST((lines * 10000 * 2 + sum(lines) OVER ()) // (2 * sum(lines) OVER ()) AS DECIMAL(38, 0)) * 0.01 AS share_pct
FROM t
