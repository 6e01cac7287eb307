-- Customers under several countries, each pair's lines and the kept country.
WITH counts AS (
    SELECT customer_id, country, count(*) AS lines
    FROM ({stage_warehouse})
    WHERE customer_id IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_id ORDER BY lines DESC, country ASC NULLS FIRST) AS r,
        count(*) OVER (PARTITION BY customer_id) AS variants
    FROM counts
)
SELECT customer_id, country, lines, r = 1 AS is_chosen FROM ranked WHERE variants >= 2
