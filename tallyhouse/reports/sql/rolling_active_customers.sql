WITH ${purchases},
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS today
    FROM purchases
)
SELECT today AS order_date,
       count(DISTINCT customer_id) FILTER (p.order_date = today) AS active_1d,
       count(DISTINCT customer_id) FILTER (p.order_date > today - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d,
       active_1d / nullif(active_30d, 0) AS stickiness
FROM days LEFT JOIN purchases p ON p.order_date BETWEEN today - 29 AND today
GROUP BY today
