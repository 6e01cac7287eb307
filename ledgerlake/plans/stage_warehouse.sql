-- Warehouse staging of the raw lines, for checking the Spark plans with DuckDB.
SELECT
    Invoice AS invoice_no,
    StockCode AS stock_code,
    trim(Description, {ws}) AS description,
    Quantity AS quantity,
    InvoiceDate AS invoice_ts,
    CAST(InvoiceDate AS DATE) AS invoice_date,
    CASE WHEN NOT isnan(Price) THEN CAST(Price AS DECIMAL(17, 9)) END AS unit_price,
    CASE WHEN NOT isnan(Customer_ID) THEN CAST(trunc(Customer_ID) AS BIGINT) END AS customer_id,
    trim(Country, {ws}) AS country,
    source_sheet,
    CAST(round(CAST(Quantity AS DECIMAL(20, 0)) * CASE WHEN NOT isnan(Price) THEN CAST(Price AS DECIMAL(17, 9)) END, 2) AS DECIMAL(18, 2)) AS revenue,
    {type_rule} AS transaction_type
FROM retail_raw
