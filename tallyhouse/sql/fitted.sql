-- Needs `incoming`. Cuts the padding beyond the widths and marks what staging refuses.
fitted AS (
    SELECT * REPLACE (
               left(uniq_id, greatest(32, length(rtrim(uniq_id, ' ')))) AS uniq_id,
               left(status, 10) AS status,
               left(city_name, 100) AS city_name,
               left(first_name, 100) AS first_name,
               left(last_name, 100) AS last_name,
               left(item_name, 100) AS item_name
           ),
           coalesce(
               uniq_id IS NULL OR date_time IS NULL
               OR city_id IS NULL OR customer_id IS NULL OR item_id IS NULL
               OR length(rtrim(uniq_id, ' ')) > 32 OR length(rtrim(status, ' ')) > 10
               OR length(rtrim(city_name, ' ')) > 100 OR length(rtrim(item_name, ' ')) > 100
               OR length(rtrim(first_name, ' ')) > 100 OR length(rtrim(last_name, ' ')) > 100
               OR abs(payment_amount) >= 100000000,
               false
           ) AS faulty
    FROM incoming
)
