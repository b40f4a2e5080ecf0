WITH ${facts},
ranked AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, city_id, item_id,
           coalesce(sum(payment_amount), 0)::DECIMAL(20, 2) AS total_revenue,
           count(DISTINCT customer_id) AS customers,
           row_number() OVER (
               PARTITION BY month_start, city_id ORDER BY total_revenue DESC, item_id
           ) AS place
    FROM facts
    GROUP BY month_start, city_id, item_id
)
SELECT month_start, city_id, place::INTEGER AS item_rank, item_id, item_name,
       total_revenue, customers
FROM ranked LEFT JOIN d_item USING (item_id)
WHERE place <= 5
