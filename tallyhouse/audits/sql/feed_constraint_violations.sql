WITH ${feed_lines},
checked AS (
    SELECT line_id, increment_date,
           uniq_id IS NULL OR line_id = min(line_id) OVER (
               PARTITION BY increment_date, left(uniq_id, greatest(32, length(rtrim(uniq_id, ' '))))
           ) AS blocks_increment,
           CASE WHEN uniq_id IS NULL THEN 'not_null'
                WHEN length(rtrim(uniq_id, ' ')) > 32 THEN 'too_long' END AS uniq_id,
           if(date_time IS NULL, 'not_null', NULL) AS date_time,
           if(city_id IS NULL, 'not_null', NULL) AS city_id,
           if(customer_id IS NULL, 'not_null', NULL) AS customer_id,
           if(item_id IS NULL, 'not_null', NULL) AS item_id,
           if(length(rtrim(city_name, ' ')) > 100, 'too_long', NULL) AS city_name,
           if(length(rtrim(first_name, ' ')) > 100, 'too_long', NULL) AS first_name,
           if(length(rtrim(last_name, ' ')) > 100, 'too_long', NULL) AS last_name,
           if(length(rtrim(item_name, ' ')) > 100, 'too_long', NULL) AS item_name,
           if(length(rtrim(status, ' ')) > 10, 'too_long', NULL) AS status,
           if(abs(payment_amount) >= 100000000, 'out_of_range', NULL) AS payment_amount
    FROM feed_lines
)
SELECT line_id, increment_date, column_name, rule, blocks_increment
FROM (
    UNPIVOT checked ON COLUMNS(* EXCLUDE (line_id, increment_date, blocks_increment))
    INTO NAME column_name VALUE rule
)
