WITH ${purchases},
firsts AS (
    SELECT customer_id, item_id, min(order_date) AS first_day
    FROM purchases
    GROUP BY ALL
    HAVING first_day + 90 <= (SELECT max(order_date) FROM purchases)
),
outcomes AS (
    SELECT f.item_id, bool_or(p.item_id = f.item_id) AS same_item, count(p.id) > 0 AS any_item
    FROM firsts f
    LEFT JOIN purchases p
        ON p.customer_id = f.customer_id AND p.order_date BETWEEN first_day + 1 AND first_day + 90
    GROUP BY f.customer_id, f.item_id
)
SELECT item_id, item_name,
       count(*) AS buyers,
       count(*) FILTER (same_item) AS same_item_buyers,
       count(*) FILTER (any_item) AS any_item_buyers,
       same_item_buyers / buyers AS same_item_rate,
       any_item_buyers / buyers AS any_item_rate
FROM outcomes LEFT JOIN d_item USING (item_id)
GROUP BY item_id, item_name
