-- The ten real products with the highest SALE revenue.
WITH fact AS ({fact_sales_warehouse}),
products AS ({dim_product_warehouse}),
sales AS (
    SELECT product_key, CAST(sum(revenue) AS DECIMAL(28, 2)) AS total_revenue, sum(quantity) AS total_qty
    FROM fact WHERE transaction_type = 'SALE' GROUP BY 1
)
SELECT p.stock_code, p.description, s.total_revenue, CAST(s.total_qty AS BIGINT) AS total_qty
FROM sales s JOIN products p USING (product_key)
WHERE upper(p.stock_code) NOT IN ('POST', 'DOT', 'C2', 'M', 'B', 'D', 'S', 'BANK CHARGES', 'AMAZONFEE', 'CRUK', 'PADS', 'GIFT')
ORDER BY s.total_revenue DESC, p.stock_code ASC
LIMIT 10
