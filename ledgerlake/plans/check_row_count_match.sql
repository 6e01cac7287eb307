-- One row when the fact and staging row counts differ.
WITH c AS (SELECT (SELECT count(*) FROM ({fact_sales_warehouse})) AS fact_rows, (SELECT count(*) FROM ({stage_warehouse})) AS staging_rows)
SELECT fact_rows, staging_rows FROM c WHERE fact_rows <> staging_rows
