-- Units sold and returned per real product, and the return rate.
WITH k AS (
    SELECT product_key,
        coalesce(sum(quantity) FILTER (WHERE transaction_type = 'SALE'), 0) AS sold_qty,
        coalesce(-sum(quantity) FILTER (WHERE transaction_type = 'CANCELLATION'), 0) AS returned_qty
    FROM ({fact_sales_warehouse})
    WHERE transaction_type IN ('SALE', 'CANCELLATION')
    GROUP BY 1
),
p AS ({dim_product_warehouse})
SELECT p.stock_code, p.description, CAST(sold_qty AS BIGINT) AS sold_qty, CAST(returned_qty AS BIGINT) AS returned_qty,
    CASE WHEN sold_qty = 0 THEN NULL ELSE CAST(CAST(
        (CASE WHEN (returned_qty < 0) <> (sold_qty < 0) THEN -1 ELSE 1 END)
        * ((abs(returned_qty) * 1000 * 2 + abs(sold_qty)) // (2 * abs(sold_qty))) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1)) END AS return_rate_pct
FROM k JOIN p USING (product_key)
WHERE upper(p.stock_code) NOT IN ('POST', 'DOT', 'C2', 'M', 'B', 'D', 'S', 'BANK CHARGES', 'AMAZONFEE', 'CRUK', 'PADS', 'GIFT')
