-- Per raw column: declared type, rows, missing values, and the invoice date range.
WITH t AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE Invoice IS NULL) AS m1,
        count(*) FILTER (WHERE StockCode IS NULL) AS m2,
        count(*) FILTER (WHERE Description IS NULL) AS m3,
        count(*) FILTER (WHERE Quantity IS NULL) AS m4,
        count(*) FILTER (WHERE InvoiceDate IS NULL) AS m5,
        count(*) FILTER (WHERE Price IS NULL OR isnan(Price)) AS m6,
        count(*) FILTER (WHERE Customer_ID IS NULL OR isnan(Customer_ID)) AS m7,
        count(*) FILTER (WHERE Country IS NULL) AS m8,
        count(*) FILTER (WHERE source_sheet IS NULL) AS m9,
        count(*) FILTER (WHERE source_pos IS NULL) AS m10,
        strftime(min(InvoiceDate), '%Y-%m-%d %H:%M:%S') AS lo,
        strftime(max(InvoiceDate), '%Y-%m-%d %H:%M:%S') AS hi
    FROM retail_raw
)
SELECT 'Invoice', 'string', n, m1, NULL, NULL FROM t UNION ALL
SELECT 'StockCode', 'string', n, m2, NULL, NULL FROM t UNION ALL
SELECT 'Description', 'string', n, m3, NULL, NULL FROM t UNION ALL
SELECT 'Quantity', 'bigint', n, m4, NULL, NULL FROM t UNION ALL
SELECT 'InvoiceDate', 'timestamp_ntz', n, m5, lo, hi FROM t UNION ALL
SELECT 'Price', 'double', n, m6, NULL, NULL FROM t UNION ALL
SELECT 'Customer_ID', 'double', n, m7, NULL, NULL FROM t UNION ALL
SELECT 'Country', 'string', n, m8, NULL, NULL FROM t UNION ALL
SELECT 'source_sheet', 'string', n, m9, NULL, NULL FROM t UNION ALL
SELECT 'source_pos', 'bigint', n, m10, NULL, NULL FROM t
