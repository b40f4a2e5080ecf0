WITH ${purchases},
customers AS (
    SELECT customer_id,
           ((SELECT max(order_date) FROM purchases) - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_date)::INTEGER AS purchase_days,
           sum(payment_amount)::DECIMAL(20, 2) AS spend,
           count(*) OVER () AS n
    FROM purchases
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INTEGER AS spend_score
FROM customers
