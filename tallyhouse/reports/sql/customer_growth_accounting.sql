WITH ${purchases},
active AS (
    SELECT DISTINCT customer_id, date_trunc('week', order_date)::DATE AS week_start FROM purchases
),
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE
               AS week_start
    FROM active
),
this_week AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY customer_id) AS is_first FROM active
),
week_before AS (SELECT customer_id, week_start + 7 AS week_start, true AS was_active FROM active),
customer_weeks AS (SELECT * FROM this_week FULL JOIN week_before USING (customer_id, week_start))
SELECT week_start,
       count(is_first) AS active_customers,
       count(*) FILTER (is_first) AS first_time_customers,
       count(is_first) FILTER (was_active) AS retained_customers,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS resurrected_customers,
       count(was_active) FILTER (is_first IS NULL) AS lapsed_customers
FROM weeks LEFT JOIN customer_weeks USING (week_start)
GROUP BY week_start
