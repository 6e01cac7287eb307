-- Cleaned lines whose product or customer lookup finds nothing, before any default.
WITH s AS ({stage_etl}),
p AS ({dim_product_etl}),
c AS ({dim_customer_etl})
SELECT
    count(*) FILTER (WHERE p.product_key IS NULL) AS missing_product_keys,
    count(*) FILTER (WHERE s.customer_id IS NOT NULL AND c.customer_key IS NULL) AS missing_customer_keys
FROM s
LEFT JOIN p ON s.stock_code = p.stock_code
LEFT JOIN c ON c.customer_key <> -1 AND s.customer_id = c.customer_id AND s.country IS NOT DISTINCT FROM c.country
