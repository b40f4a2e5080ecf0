WITH ${purchases},
aged AS (
    SELECT *,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month,
           datediff('month', cohort_month, order_date) AS months_since
    FROM purchases
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           datediff('month', cohort_month, (SELECT max(order_date) FROM purchases)) AS age
    FROM aged
    GROUP BY cohort_month
),
cells AS (SELECT *, unnest(generate_series(0, age))::INTEGER AS months_since FROM cohorts)
SELECT cohort_month, cells.months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention_rate,
       coalesce(sum(payment_amount), 0)::DECIMAL(20, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY cells.months_since))::DECIMAL(20, 2)
           AS cumulative_revenue
FROM cells LEFT JOIN aged USING (cohort_month, months_since)
GROUP BY cohort_month, cells.months_since, cohort_size
