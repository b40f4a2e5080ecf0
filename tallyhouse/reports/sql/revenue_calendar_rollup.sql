WITH ${facts},
periods AS (
    SELECT grain, date_trunc(grain, order_date)::DATE AS period_start,
           coalesce(sum(payment_amount), 0)::DECIMAL(20, 2) AS total_revenue,
           coalesce(sum(payment_amount) FILTER (isodow(order_date) > 5), 0)::DECIMAL(20, 2)
               AS weekend_revenue,
           count(DISTINCT customer_id) AS customers
    FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM facts)
    GROUP BY ALL
)
SELECT p.*, b.total_revenue AS previous_revenue
FROM periods p
LEFT JOIN periods b
    ON b.grain = p.grain AND b.period_start + ('1 ' || b.grain)::INTERVAL = p.period_start
