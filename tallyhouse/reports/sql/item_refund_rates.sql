WITH ${dated_lines}
SELECT date_trunc('month', order_date)::DATE AS month_start, item_id,
       count(*) AS line_count,
       count(*) FILTER (status = 'refunded') AS refunded_lines,
       refunded_lines / line_count AS refund_rate,
       coalesce(sum(payment_amount) FILTER (status = 'refunded'), 0)::DECIMAL(20, 2)
           AS refunded_amount,
       count(*) FILTER (amount < 0) AS negative_fact_lines,
       count(*) FILTER (coalesce(status, '') NOT IN ('shipped', 'refunded')) AS odd_status_lines
FROM dated_lines
GROUP BY month_start, item_id
