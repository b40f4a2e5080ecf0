WITH ${dated_lines},
mentions AS (
    SELECT 'd_city' AS dimension, city_id AS member_id, 'city_name' AS column_name,
           d.city_name AS stored_value, l.city_name AS latest_value, date_time AS seen_at, uniq_id
    FROM dated_lines l JOIN d_city d USING (city_id)
    UNION ALL
    SELECT 'd_customer', customer_id, 'first_name', d.first_name, l.first_name, date_time, uniq_id
    FROM dated_lines l JOIN d_customer d USING (customer_id)
    UNION ALL
    SELECT 'd_customer', customer_id, 'last_name', d.last_name, l.last_name, date_time, uniq_id
    FROM dated_lines l JOIN d_customer d USING (customer_id)
    UNION ALL
    SELECT 'd_item', item_id, 'item_name', d.item_name, l.item_name, date_time, uniq_id
    FROM dated_lines l JOIN d_item d USING (item_id)
)
SELECT * EXCLUDE (uniq_id)
FROM mentions
WHERE latest_value IS NOT NULL
QUALIFY stored_value IS DISTINCT FROM latest_value AND 1 = row_number() OVER (
    PARTITION BY dimension, member_id, column_name ORDER BY seen_at DESC, uniq_id DESC
)
