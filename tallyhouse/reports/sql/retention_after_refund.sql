WITH ${facts},
months AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month_start,
           coalesce(min(payment_amount) < 0, false) AS had_refund,
           max(payment_amount) > 0 AS bought,
           sum(payment_amount) AS revenue
    FROM facts
    GROUP BY ALL
)
SELECT m.month_start, m.had_refund,
       count(*) AS customers,
       count(*) FILTER (n.bought) AS returned_customers,
       returned_customers / customers AS return_rate,
       coalesce(sum(n.revenue), 0)::DECIMAL(20, 2) AS next_month_revenue
FROM months m
LEFT JOIN months n
    ON n.customer_id = m.customer_id AND n.month_start = m.month_start + INTERVAL 1 MONTH
WHERE m.month_start < (SELECT max(month_start) FROM months)
GROUP BY m.month_start, m.had_refund
