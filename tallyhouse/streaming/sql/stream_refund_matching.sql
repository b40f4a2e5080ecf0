WITH ${feed_lines}
SELECT r.line_id, r.uniq_id,
       r.increment_date AS refund_date, r.payment_amount AS refund_amount,
       s.increment_date AS shipped_date, s.payment_amount AS shipped_amount
FROM feed_lines r
LEFT JOIN feed_lines s
    ON s.uniq_id = r.uniq_id AND s.status = 'shipped'
    AND s.increment_date BETWEEN r.increment_date - 30 AND r.increment_date - 1
WHERE r.status = 'refunded' AND r.uniq_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY s.increment_date DESC, s.line_id) = 1
