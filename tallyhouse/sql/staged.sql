-- Needs `applied`. The staging table after those lines.
staged AS (
    SELECT uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name, item_id,
           item_name, quantity, payment_amount::DECIMAL(10, 2) AS payment_amount, status,
           increment_date
    FROM (SELECT * FROM applied UNION ALL BY NAME SELECT * FROM user_order_log)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY uniq_id ORDER BY increment_date DESC NULLS LAST, line_id
    )
)
