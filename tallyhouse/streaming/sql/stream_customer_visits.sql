WITH marked AS (
    SELECT *,
           coalesce(
               date_time > lag(date_time) OVER (PARTITION BY customer_id ORDER BY date_time)
                   + INTERVAL 30 MINUTES,
               true
           ) AS opens
    FROM user_order_log
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY date_time) AS visit
    FROM marked
)
SELECT customer_id,
       min(date_time) AS visit_start,
       max(date_time) AS visit_end,
       count(*) AS line_count,
       count(DISTINCT item_id) AS item_count,
       coalesce(sum(if(status = 'refunded', -payment_amount, payment_amount)), 0)::DECIMAL(20, 2)
           AS net_revenue
FROM numbered
GROUP BY customer_id, visit
