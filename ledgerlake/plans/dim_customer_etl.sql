-- (customer id, country) pairs numbered by first appearance, plus the unknown member.
WITH pairs AS (
    SELECT
        CAST(CAST(trunc(Customer_ID) AS BIGINT) AS VARCHAR) AS customer_id,
        Country AS country,
        min(source_pos) AS first_pos
    FROM retail_raw
    WHERE Customer_ID IS NOT NULL AND NOT isnan(Customer_ID)
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY first_pos) AS INTEGER) AS customer_key, customer_id, country FROM pairs
UNION ALL
SELECT -1, 'UNKNOWN', 'Unknown'
