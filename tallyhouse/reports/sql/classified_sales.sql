WITH ${facts}
SELECT id, date_id, item_id, customer_id, quantity, payment_amount,
       week(order_date)::INTEGER AS period_id,
       strftime(order_date, '%G-W%V-%u') AS period_name,
       if(payment_amount < 0, 'refunded', NULL) AS refund_flag,
       count(*) OVER (PARTITION BY customer_id, week(order_date)) AS orders_in_week,
       if(orders_in_week = 1, 'new', 'returning') AS customer_group
FROM facts
