-- One row per stock code with its most frequent description (NULL counted, wins ties).
WITH counts AS (
    SELECT stock_code, description, count(*) AS n
    FROM ({stage_warehouse})
    WHERE stock_code IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description ASC NULLS FIRST) AS r FROM counts
)
SELECT md5(stock_code) AS product_key, stock_code, description FROM ranked WHERE r = 1
