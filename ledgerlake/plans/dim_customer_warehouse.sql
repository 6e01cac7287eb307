-- One row per customer id with its most frequent country, plus the unknown member.
WITH counts AS (
    SELECT customer_id, country, count(*) AS n
    FROM ({stage_warehouse})
    WHERE customer_id IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country ASC NULLS FIRST) AS r FROM counts
)
SELECT md5(CAST(customer_id AS VARCHAR)) AS customer_key, customer_id, country FROM ranked WHERE r = 1
UNION ALL
SELECT 'UNKNOWN', NULL, 'Unknown'
