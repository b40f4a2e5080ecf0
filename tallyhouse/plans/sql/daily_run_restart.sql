WITH ${applied_feed},
${staged},
${unknown_members},
${new_facts},
every_row AS (
    SELECT 'user_order_log' AS table_name, true AS was_there, false AS is_there, payment_amount
    FROM user_order_log
    UNION ALL SELECT 'user_order_log', false, true, payment_amount FROM staged
    UNION ALL SELECT 'd_city', true, true, NULL FROM d_city
    UNION ALL SELECT 'd_customer', true, true, NULL FROM d_customer
    UNION ALL SELECT 'd_item', true, true, NULL FROM d_item
    UNION ALL SELECT dimension, false, true, NULL FROM added
    UNION ALL SELECT 'f_sales', true, true, payment_amount FROM f_sales
    UNION ALL SELECT 'f_sales', false, true, payment_amount FROM new_facts
)
SELECT table_name,
       count(*) FILTER (was_there) AS rows_before,
       count(*) FILTER (is_there) AS rows_after,
       coalesce(sum(payment_amount) FILTER (is_there), 0)::DECIMAL(20, 2) AS amount_after
FROM unnest(['user_order_log', 'd_city', 'd_customer', 'd_item', 'f_sales']) names(table_name)
LEFT JOIN every_row USING (table_name)
GROUP BY table_name
