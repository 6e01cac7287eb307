-- Raw rows, distinct lines on the eight export columns, and the difference.
WITH g AS (
    SELECT count(*) AS copies
    FROM retail_raw
    GROUP BY Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country
)
SELECT CAST(sum(copies) AS BIGINT) AS rows_in, count(*) AS rows_out, CAST(sum(copies) - count(*) AS BIGINT) AS dropped FROM g
