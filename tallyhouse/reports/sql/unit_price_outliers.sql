WITH prices AS (
    SELECT uniq_id, item_id,
           ((payment_amount * 200)::HUGEINT + quantity) // (2 * quantity::HUGEINT) AS cents
    FROM user_order_log
    WHERE quantity > 0 AND payment_amount > 0
),
medians AS (
    SELECT item_id, list(cents ORDER BY cents)[(count(*) + 1) // 2] AS median_cents
    FROM prices
    GROUP BY item_id
)
SELECT uniq_id, item_id,
       (cents::BIGINT * 0.01)::DECIMAL(10, 2) AS unit_price,
       (median_cents::BIGINT * 0.01)::DECIMAL(10, 2) AS median_price,
       if(cents > median_cents, 'high', 'low') AS direction
FROM prices JOIN medians USING (item_id)
WHERE cents > 5 * median_cents OR 5 * cents < median_cents
