WITH ${purchases},
gaps AS (
    SELECT *,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM purchases)
)
SELECT customer_id,
       count(*)::INTEGER AS purchase_days,
       min(gap)::INTEGER AS min_gap,
       max(gap)::INTEGER AS max_gap,
       avg(gap) AS mean_gap,
       median(gap) AS median_gap,
       ((SELECT max(order_date) FROM purchases) - max(order_date))::INTEGER AS days_since_last,
       (SELECT max(order_date) FROM purchases) - max(order_date) > max(gap) AS is_overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) > 1
