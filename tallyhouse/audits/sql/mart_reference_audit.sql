WITH ${facts},
problems AS (
    SELECT 'd_city' AS dimension, city_id AS member_id, 'missing' AS problem, id, payment_amount
    FROM f_sales ANTI JOIN d_city USING (city_id)
    UNION ALL
    SELECT 'd_customer', customer_id, 'missing', id, payment_amount
    FROM f_sales ANTI JOIN d_customer USING (customer_id)
    UNION ALL
    SELECT 'd_item', item_id, 'missing', id, payment_amount
    FROM f_sales ANTI JOIN d_item USING (item_id)
    UNION ALL
    SELECT 'd_calendar', date_id, 'missing', id, payment_amount
    FROM f_sales ANTI JOIN facts USING (id)
    UNION ALL
    SELECT 'd_city', city_id, 'unused', NULL, NULL
    FROM d_city ANTI JOIN f_sales USING (city_id) WHERE city_id IS NOT NULL
    UNION ALL
    SELECT 'd_customer', customer_id, 'unused', NULL, NULL
    FROM d_customer ANTI JOIN f_sales USING (customer_id)
    UNION ALL
    SELECT 'd_item', item_id, 'unused', NULL, NULL FROM d_item ANTI JOIN f_sales USING (item_id)
)
SELECT dimension, member_id, problem, count(id) AS fact_count,
       coalesce(sum(payment_amount), 0)::DECIMAL(20, 2) AS amount
FROM problems
GROUP BY dimension, member_id, problem
