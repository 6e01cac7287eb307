-- ETL staging over the raw lines and the later delivery together.
WITH lines AS (
    SELECT DISTINCT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country
    FROM (SELECT * FROM retail_raw UNION ALL SELECT * FROM retail_new_lines)
),
cleaned AS (
    SELECT *, trim(Description, {ws}) AS d FROM lines
)
SELECT
    Invoice AS invoice_no,
    StockCode AS stock_code,
    CASE WHEN d IN ('', 'nan', 'None') THEN NULL ELSE d END AS description,
    Quantity AS quantity,
    InvoiceDate AS invoice_date,
    Price AS unit_price,
    CASE WHEN NOT isnan(Customer_ID) THEN CAST(CAST(trunc(Customer_ID) AS BIGINT) AS VARCHAR) END AS customer_id,
    Country AS country,
    CASE
        WHEN Invoice LIKE 'A%' OR upper(StockCode) IN ('B', 'BANK CHARGES', 'AMAZONFEE') THEN 'ADJUSTMENT'
        WHEN Invoice LIKE 'C%' THEN 'CANCELLATION'
        WHEN Quantity < 0 THEN 'WRITE_OFF'
        WHEN upper(StockCode) IN ('POST', 'DOT', 'C2') THEN 'SHIPPING'
        ELSE 'SALE'
    END AS transaction_type,
    round_even(CAST(Quantity AS DOUBLE) * Price * 100.0, 0) / 100.0 AS revenue
FROM cleaned
