WITH ${facts}
SELECT date_trunc('quarter', order_date)::DATE AS quarter_start,
       c.city_id AS home_city_id,
       city_name AS home_city_name,
       count(DISTINCT f.customer_id) AS customers,
       coalesce(sum(payment_amount), 0)::DECIMAL(20, 2) AS total_revenue,
       coalesce(sum(payment_amount) FILTER (f.city_id != c.city_id), 0)::DECIMAL(20, 2)
           AS away_revenue
FROM facts f
LEFT JOIN d_customer c ON c.customer_id = f.customer_id
LEFT JOIN d_city ON d_city.city_id = c.city_id
GROUP BY ALL
