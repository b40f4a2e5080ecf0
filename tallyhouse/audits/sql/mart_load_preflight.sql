WITH staged AS (SELECT * FROM user_order_log),
${unknown_members},
refused AS (SELECT * FROM candidates WHERE has_conflict OR too_long),
dimensions AS (SELECT unnest(['d_city', 'd_customer', 'd_item']) AS dimension),
counted AS (
    SELECT dimension AS target, 'unique_key' AS rule, count(*) FILTER (has_conflict) AS violations
    FROM dimensions LEFT JOIN refused USING (dimension) GROUP BY dimension
    UNION ALL
    SELECT dimension, 'name_width', count(*) FILTER (too_long)
    FROM dimensions LEFT JOIN refused USING (dimension) GROUP BY dimension
    UNION ALL
    SELECT 'f_sales', 'date_reference', count(*)
    FROM staged WHERE year(date_time) NOT BETWEEN 1970 AND 2049
    UNION ALL
    SELECT 'f_sales', 'customer_reference', count(*)
    FROM staged JOIN refused ON dimension = 'd_customer' AND member_id = customer_id
    UNION ALL
    SELECT 'f_sales', 'item_reference', count(*)
    FROM staged JOIN refused ON dimension = 'd_item' AND member_id = item_id
)
SELECT *, sum(violations) OVER (PARTITION BY target) > 0 AS target_aborts FROM counted
