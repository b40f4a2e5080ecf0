WITH ${facts},
spans AS (
    SELECT city_id, min(order_date) AS opened, max(order_date) AS closed FROM facts GROUP BY ALL
),
days AS (
    SELECT city_id, unnest(generate_series(opened, closed, INTERVAL 1 DAY))::DATE AS order_date
    FROM spans
),
daily AS (
    SELECT city_id, order_date, coalesce(sum(payment_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM days LEFT JOIN facts USING (city_id, order_date)
    GROUP BY ALL
)
SELECT d.*,
       (sum(d.revenue) OVER (
           PARTITION BY d.city_id ORDER BY d.order_date RANGE INTERVAL 6 DAYS PRECEDING
       ))::DECIMAL(20, 2) AS revenue_7d,
       (sum(d.revenue) OVER (
           PARTITION BY d.city_id, year(d.order_date) ORDER BY d.order_date
       ))::DECIMAL(20, 2) AS revenue_ytd,
       b.revenue AS revenue_year_before
FROM daily d LEFT JOIN daily b ON b.city_id = d.city_id AND b.order_date = d.order_date - 364
