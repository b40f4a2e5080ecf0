feed_lines AS (
    SELECT DISTINCT * REPLACE (if(has_status, status, 'shipped') AS status) FROM user_order_log_inc
)
