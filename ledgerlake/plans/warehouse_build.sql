-- The stored warehouse fact read back: the same rows as the fact.
SELECT * FROM ({fact_sales_warehouse})
