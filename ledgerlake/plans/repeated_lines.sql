-- Raw lines occurring more than once, with where their copies sit.
SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country,
    count(*) AS copies, count(DISTINCT source_sheet) AS sheets, min(source_pos) AS first_pos, max(source_pos) AS last_pos
FROM retail_raw
GROUP BY Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country
HAVING count(*) > 1
