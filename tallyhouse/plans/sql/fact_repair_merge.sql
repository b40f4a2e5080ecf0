WITH ${dated_lines},
both_sides AS (
    SELECT * FROM f_sales
    UNION ALL
    SELECT NULL, date_id, item_id, customer_id, city_id, quantity, amount FROM dated_lines
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY id IS NULL, date_id, item_id, customer_id, city_id, quantity, payment_amount
        ORDER BY id
    ) AS nth
    FROM both_sides
)
SELECT if(id IS NULL, 'insert', 'delete') AS action, id AS deleted_id, * EXCLUDE (id, nth)
FROM numbered
QUALIFY 1 = count(*) OVER (
    PARTITION BY nth, date_id, item_id, customer_id, city_id, quantity, payment_amount
)
