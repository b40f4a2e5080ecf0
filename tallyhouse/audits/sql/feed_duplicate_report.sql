WITH ${states}
SELECT k.increment_date, k.uniq_id, k.line_id AS kept_line_id,
       count(*) AS dropped_lines,
       count(*) FILTER (
           struct_pack(d.date_time, d.city_id, d.city_name, d.customer_id, d.first_name,
               d.last_name, d.item_id, d.item_name, d.quantity, d.payment_amount, d.status)
           IS DISTINCT FROM
           struct_pack(k.date_time, k.city_id, k.city_name, k.customer_id, k.first_name,
               k.last_name, k.item_id, k.item_name, k.quantity, k.payment_amount, k.status)
       ) AS conflicting_lines,
       count(*) FILTER (d.status = 'refunded' AND k.status IS DISTINCT FROM 'refunded') > 0
           AS refund_lost
FROM deliveries k
JOIN feed_lines d
    ON d.increment_date = k.increment_date AND d.uniq_id = k.uniq_id AND d.line_id > k.line_id
GROUP BY k.increment_date, k.uniq_id, k.line_id
