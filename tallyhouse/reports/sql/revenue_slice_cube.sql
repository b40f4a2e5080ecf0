WITH ${facts},
slices AS (
    SELECT month_start, city_id, item_id,
           count(*) AS fact_count,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           sum(greatest(payment_amount, 0))::DECIMAL(20, 2) AS gross_revenue,
           sum(least(payment_amount, 0))::DECIMAL(20, 2) AS refund_amount,
           coalesce(sum(payment_amount), 0)::DECIMAL(20, 2) AS total_revenue
    FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM facts)
    GROUP BY CUBE (month_start, city_id, item_id)
    HAVING count(*) > 0
)
SELECT month_start, s.city_id, s.item_id, city_name, item_name,
       fact_count, units, gross_revenue, refund_amount, total_revenue
FROM slices s LEFT JOIN d_city USING (city_id) LEFT JOIN d_item USING (item_id)
