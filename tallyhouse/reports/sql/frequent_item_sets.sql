WITH ${purchases},
held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, date_id) AS basket, item_id
    FROM purchases
),
baskets AS (SELECT count(DISTINCT basket) AS n, greatest(5, n / 1000) AS support FROM held),
ones AS (
    SELECT basket, item_id, [item_id] AS items, support,
           count(*) OVER (PARTITION BY item_id) / n AS chance
    FROM held, baskets
    QUALIFY count(*) OVER (PARTITION BY item_id) >= support
),
twos AS (
    SELECT basket, b.item_id, a.items || b.items AS items, a.chance * b.chance AS chance
    FROM ones a JOIN ones b USING (basket)
    WHERE a.item_id < b.item_id
    QUALIFY count(*) OVER (PARTITION BY a.items, b.item_id) >= b.support
),
threes AS (
    SELECT basket, b.item_id, a.items || b.items AS items, a.chance * b.chance AS chance
    FROM twos a JOIN ones b USING (basket)
    WHERE a.item_id < b.item_id
    QUALIFY count(*) OVER (PARTITION BY a.items, b.item_id) >= b.support
),
fours AS (
    SELECT basket, b.item_id, a.items || b.items AS items, a.chance * b.chance AS chance
    FROM threes a JOIN ones b USING (basket)
    WHERE a.item_id < b.item_id
    QUALIFY count(*) OVER (PARTITION BY a.items, b.item_id) >= b.support
)
SELECT array_to_string(items, ',') AS item_set,
       len(items)::INTEGER AS set_size,
       count(*) AS basket_count,
       count(*) / (SELECT n FROM baskets) / any_value(chance) AS lift
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY items
