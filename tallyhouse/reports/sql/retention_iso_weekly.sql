WITH ${facts},
weekly AS (
    SELECT *, date_trunc('week', order_date)::DATE AS week_start,
           count(*) OVER (PARTITION BY customer_id, week_start) = 1 AS alone
    FROM facts
)
SELECT week_start, strftime(week_start, '%G-W%V') AS period_name, item_id,
       count(DISTINCT customer_id) FILTER (alone) AS new_customers_count,
       count(DISTINCT customer_id) FILTER (NOT alone) AS returning_customers_count,
       count(DISTINCT customer_id) FILTER (payment_amount < 0) AS refunded_customer_count,
       coalesce(sum(payment_amount) FILTER (alone), 0)::DECIMAL(20, 2) AS new_customers_revenue,
       coalesce(sum(payment_amount) FILTER (NOT alone), 0)::DECIMAL(20, 2)
           AS returning_customers_revenue,
       sum(least(payment_amount, 0))::DECIMAL(20, 2) AS customers_refunded
FROM weekly
GROUP BY week_start, item_id
