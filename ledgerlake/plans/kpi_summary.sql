-- Net revenue, known customers, return rate and average order value.
WITH t AS (
    SELECT
        CAST(coalesce(sum(revenue) FILTER (WHERE transaction_type IN ('SALE', 'SHIPPING', 'CANCELLATION')), 0) AS DECIMAL(28, 2)) AS net_revenue,
        count(DISTINCT customer_key) FILTER (WHERE customer_key <> 'UNKNOWN') AS customers,
        CAST(coalesce(sum(revenue) FILTER (WHERE transaction_type = 'SALE'), 0) AS DECIMAL(28, 2)) AS sales,
        CAST(coalesce(sum(revenue) FILTER (WHERE transaction_type = 'CANCELLATION'), 0) AS DECIMAL(28, 2)) AS cancelled,
        count(DISTINCT invoice_no) FILTER (WHERE transaction_type = 'SALE') AS orders
    FROM ({fact_sales_warehouse})
)
SELECT net_revenue, customers, {kpi_return_rate} AS return_rate_pct, {kpi_order_value} AS avg_order_value FROM t
