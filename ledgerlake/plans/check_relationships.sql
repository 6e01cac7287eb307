-- Fact keys without a matching row in their dimension.
WITH f AS ({fact_sales_warehouse}),
d AS ({dim_date_fixed}), p AS ({dim_product_warehouse}), c AS ({dim_customer_warehouse})
SELECT 'date_key' AS relationship, CAST(date_key AS VARCHAR) AS child_key, count(*) AS orphan_rows
FROM f WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM d) GROUP BY 1, 2
UNION ALL
SELECT 'product_key', product_key, count(*) FROM f WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM p) GROUP BY 1, 2
UNION ALL
SELECT 'customer_key', customer_key, count(*) FROM f WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM c WHERE customer_key IS NOT NULL) GROUP BY 1, 2
