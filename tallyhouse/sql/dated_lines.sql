dated_lines AS (
    SELECT *,
           date_time::DATE AS order_date,
           strftime(date_time, '%Y%m%d')::INTEGER AS date_id,
           if(status = 'refunded', -payment_amount, payment_amount) AS amount
    FROM user_order_log
    WHERE year(date_time) BETWEEN 1970 AND 2049
)
