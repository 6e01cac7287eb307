-- Stock codes with several descriptions, each variant's lines and the kept one.
WITH counts AS (
    SELECT stock_code, description, count(*) AS lines
    FROM ({stage_warehouse})
    WHERE stock_code IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY stock_code ORDER BY lines DESC, description ASC NULLS FIRST) AS r,
        count(*) OVER (PARTITION BY stock_code) AS variants
    FROM counts
)
SELECT stock_code, description, lines, variants, r = 1 AS is_chosen FROM ranked WHERE variants >= 2
