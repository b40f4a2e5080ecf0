${feed_lines},
deliveries AS (
    SELECT * FROM feed_lines
    WHERE uniq_id IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY increment_date, uniq_id)
),
states AS (
    SELECT *, row_number() OVER (PARTITION BY uniq_id ORDER BY increment_date NULLS FIRST) AS nth
    FROM (
        SELECT * FROM deliveries
        UNION ALL BY NAME
        SELECT * FROM user_order_log WHERE uniq_id IN (SELECT uniq_id FROM deliveries)
    )
)
