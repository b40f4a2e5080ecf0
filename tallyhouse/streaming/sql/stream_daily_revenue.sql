WITH ${feed_lines},
current_lines AS (
    SELECT * EXCLUDE (city_name) FROM feed_lines
    WHERE uniq_id IS NOT NULL AND date_time IS NOT NULL AND city_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY increment_date DESC, line_id) = 1
)
SELECT date_time::DATE AS order_date, city_id, city_name,
       count(*) AS line_count,
       count(*) FILTER (status = 'refunded') AS refunded_lines,
       coalesce(sum(if(status = 'refunded', -payment_amount, payment_amount)), 0)::DECIMAL(20, 2)
           AS net_revenue
FROM current_lines LEFT JOIN d_city USING (city_id)
GROUP BY ALL
