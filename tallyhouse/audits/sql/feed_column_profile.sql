WITH as_text AS (
    SELECT increment_date, COLUMNS(* EXCLUDE (line_id, increment_date, has_status, id))::VARCHAR
    FROM (SELECT DISTINCT * FROM user_order_log_inc)
)
SELECT increment_date, column_name,
       count(*) AS line_count,
       count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       (max(length(cell)) FILTER (column_name SIMILAR TO 'uniq_id|status|.*_name'))::INTEGER
           AS max_length
FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (increment_date))))
GROUP BY increment_date, column_name
