-- Row counts of the four ETL star tables after a refresh.
SELECT 'dim_date' AS table_name, count(*) AS rows FROM ({dim_date_observed})
UNION ALL SELECT 'dim_product', count(*) FROM ({dim_product_etl})
UNION ALL SELECT 'dim_customer', count(*) FROM ({dim_customer_etl})
UNION ALL SELECT 'fact_sales', count(*) FROM ({stage_etl})
