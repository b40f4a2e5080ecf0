WITH ${purchases},
customers AS (
    SELECT list_sort(list(DISTINCT order_date)) AS days FROM purchases GROUP BY customer_id
),
outcomes AS (
    SELECT date_trunc('quarter', days[1])::DATE AS cohort_quarter,
           coalesce(days[2], (SELECT max(order_date) FROM purchases)) - days[1] AS duration,
           len(days) > 1 AS returned
    FROM customers
),
steps AS (
    SELECT cohort_quarter, duration::INTEGER AS duration_days,
           (
               SELECT count(*) FROM outcomes later
               WHERE later.cohort_quarter = o.cohort_quarter AND later.duration >= o.duration
           ) AS at_risk,
           count(*) AS returned_customers
    FROM outcomes o
    WHERE returned
    GROUP BY cohort_quarter, duration
)
SELECT *,
       product(1 - returned_customers / at_risk)
           OVER (PARTITION BY cohort_quarter ORDER BY duration_days) AS not_returned_share
FROM steps
