-- Needs `staged` and `added`. The facts that a load appends.
new_facts AS (
    SELECT strftime(date_time, '%Y%m%d')::INTEGER AS date_id,
           item_id, customer_id, city_id, quantity,
           if(status = 'refunded', -payment_amount, payment_amount) AS payment_amount
    FROM staged
    WHERE year(date_time) BETWEEN 1970 AND 2049
      AND customer_id IN (
          SELECT customer_id FROM d_customer
          UNION SELECT member_id FROM added WHERE dimension = 'd_customer'
      )
      AND item_id IN (
          SELECT item_id FROM d_item UNION SELECT member_id FROM added WHERE dimension = 'd_item'
      )
)
