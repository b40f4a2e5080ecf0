WITH ${feed_lines},
spans AS (
    SELECT *, increment_date - unnest(range(7))::INTEGER AS window_start
    FROM feed_lines
    WHERE uniq_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT item_id, window_start,
       count(DISTINCT uniq_id) AS order_lines,
       count(DISTINCT uniq_id) FILTER (status = 'refunded') AS refunded_lines,
       refunded_lines >= greatest(3, order_lines / 4) AS alert
FROM spans
GROUP BY item_id, window_start
