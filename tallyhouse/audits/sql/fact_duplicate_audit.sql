SELECT min(id) AS first_id, max(id) AS last_id,
       date_id, item_id, customer_id, city_id, quantity, payment_amount,
       count(*) AS copies,
       (sum(payment_amount) - payment_amount)::DECIMAL(20, 2) AS surplus_amount
FROM f_sales
GROUP BY date_id, item_id, customer_id, city_id, quantity, payment_amount
HAVING copies > 1
