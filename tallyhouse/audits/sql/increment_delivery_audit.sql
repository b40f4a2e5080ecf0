WITH lines AS (
    SELECT line_id, increment_date, uniq_id, has_status,
           increment_date - date_time::DATE AS delay, count(*) AS arrivals
    FROM user_order_log_inc
    GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(min(increment_date), max(increment_date), INTERVAL 1 DAY))::DATE
        AS increment_date
    FROM lines
)
SELECT increment_date,
       count(line_id) = 0 AS is_missing,
       count(line_id) AS line_count,
       coalesce(sum(arrivals - 1), 0)::BIGINT AS repeated_rows,
       count(DISTINCT uniq_id) AS order_keys,
       count(line_id) FILTER (NOT has_status) AS old_format_lines,
       count(line_id) FILTER (delay = 0) AS same_day_lines,
       count(line_id) FILTER (delay BETWEEN 1 AND 7) AS late_week_lines,
       count(line_id) FILTER (delay > 7) AS late_longer_lines,
       count(line_id) FILTER (delay < 0) AS future_lines,
       count(line_id) FILTER (delay IS NULL) AS undated_lines
FROM days LEFT JOIN lines USING (increment_date)
GROUP BY increment_date
