WITH ${states},
refunds AS (
    SELECT (increment_date - date_time::DATE)::INTEGER AS delay_days, payment_amount
    FROM deliveries
    WHERE status = 'refunded'
      AND uniq_id NOT IN (SELECT uniq_id FROM user_order_log WHERE status = 'refunded')
    QUALIFY increment_date = min(increment_date) OVER (PARTITION BY uniq_id)
)
SELECT delay_days,
       count(*) AS refund_count,
       coalesce(sum(payment_amount), 0)::DECIMAL(20, 2) AS refunded_amount,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share
FROM refunds
WHERE delay_days >= 0
GROUP BY delay_days
