SELECT customer_id,
       min(increment_date) AS first_increment_date,
       first(l.first_name ORDER BY increment_date, line_id) AS first_name,
       first(l.last_name ORDER BY increment_date, line_id) AS last_name,
       max(city_id) AS city_id,
       count(DISTINCT [l.first_name, l.last_name]) = 1
       AND max(greatest(length(rtrim(l.first_name, ' ')), length(rtrim(l.last_name, ' ')), 0)) <= 15
           AS can_load
FROM user_order_log_inc l ANTI JOIN d_customer USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
