-- New rows have a null id: any unused id above the stored ones will do.
WITH staged AS (SELECT * FROM user_order_log),
${unknown_members}
SELECT *, false AS is_new FROM d_customer
UNION ALL
SELECT NULL, member_id, name_1, name_2, greatest_city_id, true
FROM added
WHERE dimension = 'd_customer'
