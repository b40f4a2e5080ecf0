WITH staged AS (FROM user_order_log),
${unknown_members},
${dated_lines},
refused AS (FROM unknown_members WHERE has_conflict OR too_long),
latest_customers AS (
    SELECT customer_id AS member_id,
           last(first_name ORDER BY date_time, uniq_id) FILTER (first_name IS NOT NULL) AS latest_1,
           last(last_name ORDER BY date_time, uniq_id) FILTER (last_name IS NOT NULL) AS latest_2
    FROM dated_lines GROUP BY customer_id
),
latest_items AS (
    SELECT item_id AS member_id,
           last(item_name ORDER BY date_time, uniq_id) FILTER (item_name IS NOT NULL) AS latest_1
    FROM dated_lines GROUP BY item_id
),
customers AS (
    SELECT customer_id, first_name, last_name, city_id AS home_city_id FROM d_customer
    UNION ALL
    SELECT member_id, left(latest_1, 15), left(latest_2, 15), greatest_city_id
    FROM unknown_members JOIN latest_customers USING (member_id) WHERE dimension = 'd_customer'
),
items AS (
    SELECT item_id, item_name FROM d_item
    UNION ALL
    SELECT member_id, left(latest_1, 50)
    FROM unknown_members JOIN latest_items USING (member_id) WHERE dimension = 'd_item'
)
SELECT uniq_id, NULL::BIGINT AS id, date_id, item_id, customer_id, city_id, quantity,
       amount AS payment_amount, c.first_name, c.last_name, home_city_id, i.item_name
FROM dated_lines JOIN customers c USING (customer_id) JOIN items i USING (item_id)
WHERE customer_id IN (SELECT member_id FROM refused WHERE dimension = 'd_customer')
   OR item_id IN (SELECT member_id FROM refused WHERE dimension = 'd_item')
