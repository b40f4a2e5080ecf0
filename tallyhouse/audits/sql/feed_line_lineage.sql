WITH ${applied_feed},
${staged},
${unknown_members},
refused AS (FROM unknown_members WHERE has_conflict OR too_long),
winners AS (
    SELECT uniq_id, arg_max(line_id, increment_date) AS winning_line_id FROM applied GROUP BY ALL
),
counted AS (SELECT line_id, count(*) AS arrivals FROM user_order_log_inc GROUP BY ALL),
traced AS (
    SELECT line_id, increment_date, arrivals,
           CASE WHEN increment_date NOT IN (SELECT increment_date FROM applied) THEN 'file_refused'
                WHEN line_id NOT IN (SELECT line_id FROM applied) THEN 'repeat_in_file'
                WHEN line_id != winning_line_id THEN 'replaced'
                WHEN year(date_time) NOT BETWEEN 1970 AND 2049 THEN 'outside_calendar'
                WHEN customer_id IN (SELECT member_id FROM refused WHERE dimension = 'd_customer')
                    THEN 'customer_refused'
                WHEN item_id IN (SELECT member_id FROM refused WHERE dimension = 'd_item')
                    THEN 'item_refused'
                ELSE 'loaded' END AS fate,
           winning_line_id,
           if(status = 'refunded', -payment_amount, payment_amount) AS booked_amount
    FROM fitted JOIN counted USING (line_id) LEFT JOIN winners USING (uniq_id)
)
SELECT * REPLACE (if(fate = 'loaded', booked_amount, NULL)::DECIMAL(10, 2) AS booked_amount)
FROM traced
