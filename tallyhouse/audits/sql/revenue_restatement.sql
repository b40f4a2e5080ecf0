WITH ${states},
valued AS (
    SELECT uniq_id, nth, increment_date, date_time::DATE AS order_date,
           coalesce(if(status = 'refunded', -payment_amount, payment_amount), 0) AS amount
    FROM states
),
bookings AS (
    SELECT increment_date, order_date, nth, amount FROM valued
    UNION ALL
    SELECT s.increment_date, p.order_date, s.nth, -p.amount
    FROM valued s JOIN valued p ON p.uniq_id = s.uniq_id AND p.nth = s.nth - 1
)
SELECT increment_date, order_date,
       sum(if(nth = 1, amount, 0))::DECIMAL(20, 2) AS late_line_revenue,
       sum(if(nth > 1, amount, 0))::DECIMAL(20, 2) AS revised_revenue,
       sum(amount)::DECIMAL(20, 2) AS net_change
FROM bookings
WHERE order_date < increment_date
GROUP BY increment_date, order_date
HAVING late_line_revenue != 0 OR revised_revenue != 0
