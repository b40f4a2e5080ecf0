WITH ${facts},
customers AS (
    SELECT customer_id, sum(payment_amount)::DECIMAL(20, 2) AS total_revenue
    FROM facts
    GROUP BY customer_id
    HAVING total_revenue > 0
),
ranked AS (
    SELECT *,
           row_number() OVER best_first AS revenue_rank,
           (sum(total_revenue) OVER best_first)::DECIMAL(20, 2) AS cumulative_revenue,
           sum(total_revenue) OVER () AS overall
    FROM customers
    WINDOW best_first AS (ORDER BY total_revenue DESC, customer_id)
)
SELECT * EXCLUDE (overall),
       cumulative_revenue::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (cumulative_revenue - total_revenue) < 80 * overall THEN 'A'
            WHEN 100 * (cumulative_revenue - total_revenue) < 95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
