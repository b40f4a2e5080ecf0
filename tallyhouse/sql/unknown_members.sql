-- Needs `staged`. The ids in it that their dimension lacks.
mentions AS (
    SELECT 'd_city' AS dimension, 50 AS width, city_id AS member_id,
           city_name AS a, NULL AS b, city_id
    FROM staged ANTI JOIN d_city USING (city_id)
    UNION ALL
    SELECT 'd_customer', 15, customer_id, first_name, last_name, city_id
    FROM staged ANTI JOIN d_customer USING (customer_id)
    UNION ALL
    SELECT 'd_item', 50, item_id, item_name, NULL, city_id
    FROM staged ANTI JOIN d_item USING (item_id)
),
unknown_members AS (
    SELECT dimension, member_id,
           left(any_value(a), width) AS name_1,
           left(any_value(b), width) AS name_2,
           max(city_id) AS greatest_city_id,
           count(DISTINCT [a, b]) AS name_variants,
           max(greatest(length(rtrim(a, ' ')), length(rtrim(b, ' ')), 0))::INTEGER AS longest_name,
           name_variants > 1 AS has_conflict,
           longest_name > width AS too_long,
           count(*) AS line_count
    FROM mentions
    GROUP BY dimension, width, member_id
),
candidates AS (
    SELECT * FROM unknown_members
    WHERE dimension != 'd_city' OR NOT EXISTS (SELECT 1 FROM d_city WHERE city_id IS NULL)
),
added AS (SELECT * FROM candidates WHERE NOT has_conflict AND NOT too_long)
