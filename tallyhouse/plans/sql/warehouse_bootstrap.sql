WITH counts AS (
    SELECT 'staging.user_order_log' AS table_name, 12 AS column_count, count(*) AS row_count,
           count(uniq_id) + count(date_time) + count(city_id) + count(city_name)
           + count(customer_id) + count(first_name) + count(last_name) + count(item_id)
           + count(item_name) + count(quantity) + count(payment_amount) + count(status) AS filled
    FROM user_order_log
    UNION ALL
    SELECT 'mart.d_city', 3, count(*), count(id) + count(city_id) + count(city_name) FROM d_city
    UNION ALL
    SELECT 'mart.d_customer', 5, count(*),
           count(id) + count(customer_id) + count(first_name) + count(last_name) + count(city_id)
    FROM d_customer
    UNION ALL
    SELECT 'mart.d_item', 3, count(*), count(id) + count(item_id) + count(item_name) FROM d_item
    UNION ALL
    SELECT 'mart.f_sales', 7, count(*),
           count(id) + count(date_id) + count(item_id) + count(customer_id) + count(city_id)
           + count(quantity) + count(payment_amount)
    FROM f_sales
    UNION ALL
    SELECT 'mart.d_calendar', 29, 29220, 29 * 29220
)
SELECT table_name, column_count, row_count, column_count * row_count - filled AS null_cells
FROM counts
