WITH ${dated_lines}
SELECT uniq_id, row_number() OVER (ORDER BY date_time, uniq_id) AS id,
       date_id, item_id, customer_id, city_id, quantity, amount AS payment_amount
FROM dated_lines
