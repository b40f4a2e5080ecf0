-- New rows have a null id: any unused id above the stored ones will do.
WITH staged AS (SELECT * FROM user_order_log),
${unknown_members}
SELECT *, false AS is_new FROM d_city WHERE city_id IS NOT NULL
UNION ALL
SELECT NULL, member_id, name_1, true FROM added WHERE dimension = 'd_city'
