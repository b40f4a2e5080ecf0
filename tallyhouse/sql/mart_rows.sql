-- Needs `sales`. The retention mart of those.
SELECT strftime(order_date, '%G-W%V-%u') AS period_name,
       week(order_date)::INTEGER AS period_id,
       item_id,
       count(DISTINCT customer_id) FILTER (alone) AS new_customers_count,
       count(DISTINCT customer_id) FILTER (NOT alone) AS returning_customers_count,
       count(DISTINCT customer_id) FILTER (amount < 0) AS refunded_customer_count,
       sum(if(alone, amount, 0))::DECIMAL(20, 2) AS new_customers_revenue,
       sum(if(alone, 0, amount))::DECIMAL(20, 2) AS returning_customers_revenue,
       sum(least(amount, 0))::DECIMAL(20, 2) AS customers_refunded
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, week(order_date)) = 1 AS alone FROM sales)
GROUP BY order_date, item_id
