WITH ${dated_lines},
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_id ORDER BY date_time, uniq_id) AS nth,
           row_number() OVER (
               PARTITION BY customer_id, first_name, last_name, city_id ORDER BY date_time, uniq_id
           ) AS nth_alike
    FROM dated_lines
),
runs AS (
    SELECT customer_id, first_name, last_name, city_id,
           min(nth) AS first_line, min(date_time) AS valid_from, count(*) AS line_count
    FROM numbered
    GROUP BY customer_id, first_name, last_name, city_id, nth - nth_alike
)
SELECT customer_id, row_number() OVER by_time AS version_no, first_name, last_name, city_id,
       valid_from, lead(valid_from) OVER by_time AS valid_to, line_count
FROM runs
WINDOW by_time AS (PARTITION BY customer_id ORDER BY first_line)
