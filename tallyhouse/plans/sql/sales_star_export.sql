WITH ${facts}
SELECT f.id,
       order_date AS date_actual,
       date_trunc('week', order_date)::DATE AS first_day_of_week,
       date_trunc('month', order_date)::DATE AS first_day_of_month,
       isodow(order_date) > 5 AS weekend_indr,
       f.city_id, city_name, f.customer_id, first_name, last_name, c.city_id AS home_city_id,
       f.item_id, item_name, quantity, payment_amount
FROM facts f
LEFT JOIN d_city ON d_city.city_id = f.city_id
LEFT JOIN d_customer c ON c.customer_id = f.customer_id
LEFT JOIN d_item ON d_item.item_id = f.item_id
