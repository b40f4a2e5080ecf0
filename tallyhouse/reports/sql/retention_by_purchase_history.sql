WITH ${purchases},
monthly AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start,
           month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first
    FROM purchases
)
SELECT month_start, city_id,
       count(DISTINCT customer_id) FILTER (is_first) AS first_time_customers,
       count(DISTINCT customer_id) FILTER (NOT is_first) AS repeat_customers,
       sum(if(is_first, payment_amount, 0))::DECIMAL(20, 2) AS first_time_revenue,
       sum(if(is_first, 0, payment_amount))::DECIMAL(20, 2) AS repeat_revenue,
       repeat_customers / (first_time_customers + repeat_customers) AS repeat_share
FROM monthly
GROUP BY month_start, city_id
