-- Rows of the loaded ETL fact: one per cleaned line.
SELECT count(*) AS fact_rows FROM ({stage_etl})
