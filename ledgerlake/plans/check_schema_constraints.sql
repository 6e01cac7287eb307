-- ETL star values breaking the declared required, length and range rules.
WITH dd AS ({dim_date_observed}), dp AS ({dim_product_etl}), dc AS ({dim_customer_etl}),
f AS (
    SELECT 1 AS sales_key, date_key, product_key, customer_key, invoice_no, quantity,
        round(CASE WHEN NOT isnan(unit_price) THEN CAST(unit_price AS DECIMAL(38, 9)) END, 2) AS unit_price,
        CAST(revenue AS DECIMAL(38, 2)) AS revenue, transaction_type
    FROM ({fact_sales_etl})
),
r AS (
    SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_key IS NULL) AS failures FROM dd
    UNION ALL SELECT 'dim_date' AS table_name, 'full_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE full_date IS NULL) AS failures FROM dd
    UNION ALL SELECT 'dim_date' AS table_name, 'year' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE year IS NULL) AS failures FROM dd
    UNION ALL SELECT 'dim_date' AS table_name, 'quarter' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE quarter IS NULL) AS failures FROM dd
    UNION ALL SELECT 'dim_date' AS table_name, 'month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE month IS NULL) AS failures FROM dd
    UNION ALL SELECT 'dim_date' AS table_name, 'month_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE month_name IS NULL) AS failures FROM dd
    UNION ALL SELECT 'dim_date' AS table_name, 'day_of_month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE day_of_month IS NULL) AS failures FROM dd
    UNION ALL SELECT 'dim_date' AS table_name, 'day_of_week' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE day_of_week IS NULL) AS failures FROM dd
    UNION ALL SELECT 'dim_date' AS table_name, 'day_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE day_name IS NULL) AS failures FROM dd
    UNION ALL SELECT 'dim_date' AS table_name, 'is_weekend' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_weekend IS NULL) AS failures FROM dd
    UNION ALL SELECT 'dim_date' AS table_name, 'week_of_year' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE week_of_year IS NULL) AS failures FROM dd
    UNION ALL SELECT 'dim_date', 'month_name', 'max_length', count(*) FILTER (WHERE length(month_name) > 10) FROM dd
    UNION ALL SELECT 'dim_date', 'day_name', 'max_length', count(*) FILTER (WHERE length(day_name) > 10) FROM dd
    UNION ALL SELECT 'dim_product' AS table_name, 'product_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_key IS NULL) AS failures FROM dp
    UNION ALL SELECT 'dim_product' AS table_name, 'stock_code' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE stock_code IS NULL) AS failures FROM dp
    UNION ALL SELECT 'dim_product', 'stock_code', 'max_length', count(*) FILTER (WHERE length(stock_code) > 20) FROM dp
    UNION ALL SELECT 'dim_product', 'description', 'max_length', count(*) FILTER (WHERE length(description) > 255) FROM dp
    UNION ALL SELECT 'dim_product', 'category', 'max_length', count(*) FILTER (WHERE length(category) > 50) FROM dp
    UNION ALL SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_key IS NULL) AS failures FROM dc
    UNION ALL SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM dc
    UNION ALL SELECT 'dim_customer' AS table_name, 'country' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE country IS NULL) AS failures FROM dc
    UNION ALL SELECT 'dim_customer', 'customer_id', 'max_length', count(*) FILTER (WHERE length(customer_id) > 20) FROM dc
    UNION ALL SELECT 'dim_customer', 'country', 'max_length', count(*) FILTER (WHERE length(country) > 50) FROM dc
    UNION ALL SELECT 'fact_sales' AS table_name, 'sales_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE sales_key IS NULL) AS failures FROM f
    UNION ALL SELECT 'fact_sales' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_key IS NULL) AS failures FROM f
    UNION ALL SELECT 'fact_sales' AS table_name, 'product_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_key IS NULL) AS failures FROM f
    UNION ALL SELECT 'fact_sales' AS table_name, 'customer_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_key IS NULL) AS failures FROM f
    UNION ALL SELECT 'fact_sales' AS table_name, 'invoice_no' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE invoice_no IS NULL) AS failures FROM f
    UNION ALL SELECT 'fact_sales' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE quantity IS NULL) AS failures FROM f
    UNION ALL SELECT 'fact_sales' AS table_name, 'unit_price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE unit_price IS NULL) AS failures FROM f
    UNION ALL SELECT 'fact_sales' AS table_name, 'revenue' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE revenue IS NULL) AS failures FROM f
    UNION ALL SELECT 'fact_sales' AS table_name, 'transaction_type' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE transaction_type IS NULL) AS failures FROM f
    UNION ALL SELECT 'fact_sales', 'invoice_no', 'max_length', count(*) FILTER (WHERE length(invoice_no) > 20) FROM f
    UNION ALL SELECT 'fact_sales', 'transaction_type', 'max_length', count(*) FILTER (WHERE length(transaction_type) > 15) FROM f
    UNION ALL SELECT 'fact_sales', 'unit_price', 'range', count(*) FILTER (WHERE abs(unit_price) >= 100000000) FROM f
    UNION ALL SELECT 'fact_sales', 'revenue', 'range', count(*) FILTER (WHERE abs(revenue) >= 10000000000) FROM f
    UNION ALL SELECT 'fact_sales', 'quantity', 'range', count(*) FILTER (WHERE quantity < -2147483648 OR quantity > 2147483647) FROM f
)
SELECT * FROM r WHERE failures > 0
