-- One row per stock code with its most frequent non-NULL description and a dense key.
WITH counts AS (
    SELECT stock_code, description, count(*) AS n FROM ({stage_etl}) WHERE stock_code IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY description IS NULL, n DESC, description) AS r FROM counts
)
SELECT
    CAST(row_number() OVER (ORDER BY stock_code) AS INTEGER) AS product_key,
    stock_code,
    description,
    CAST(NULL AS VARCHAR) AS category,
    upper(stock_code) NOT IN ('POST', 'DOT', 'C2', 'M', 'B', 'D', 'S', 'BANK CHARGES', 'AMAZONFEE', 'CRUK', 'PADS', 'GIFT') AS is_product
FROM ranked
WHERE r = 1
