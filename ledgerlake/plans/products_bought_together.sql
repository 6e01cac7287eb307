-- Pairs of products that share at least one in a thousand baskets, with their lift.
WITH baskets AS (
    SELECT DISTINCT invoice_no, stock_code
    FROM ({stage_warehouse})
    WHERE transaction_type = 'SALE' AND stock_code IS NOT NULL AND upper(stock_code) NOT IN ({non_product_codes})
),
per_product AS (SELECT stock_code, count(*) AS baskets FROM baskets GROUP BY stock_code),
together AS (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS both_in
    FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY ALL
),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM baskets)
SELECT code_a AS stock_code_a, code_b AS stock_code_b, both_in AS baskets_together,
       x.baskets AS baskets_a, y.baskets AS baskets_b,
       CAST(both_in AS DOUBLE) * n / (CAST(x.baskets AS DOUBLE) * y.baskets) AS lift
FROM together JOIN total ON both_in * 1000 >= n
JOIN per_product x ON x.stock_code = code_a
JOIN per_product y ON y.stock_code = code_b
