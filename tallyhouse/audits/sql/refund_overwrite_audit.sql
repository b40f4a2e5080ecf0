WITH ${states}
SELECT s.uniq_id, s.increment_date,
       p.payment_amount AS refunded_amount,
       p.increment_date AS previous_date,
       (
           SELECT min(r.increment_date) FROM deliveries r
           WHERE r.uniq_id = s.uniq_id AND r.increment_date > s.increment_date
             AND r.status = 'refunded'
       ) AS restored_date
FROM states s JOIN states p ON p.uniq_id = s.uniq_id AND p.nth = s.nth - 1
WHERE NOT s.has_status AND p.status = 'refunded'
