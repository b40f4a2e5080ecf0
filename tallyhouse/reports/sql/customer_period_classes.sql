WITH ${facts},
years AS (
    SELECT customer_id, week(order_date)::INTEGER AS period_id, isoyear(order_date), count(*) AS n
    FROM facts
    GROUP BY ALL
)
SELECT customer_id, period_id,
       sum(n)::BIGINT AS orders_in_week,
       if(sum(n) = 1, 'new', 'returning') AS customer_group,
       count(*)::INTEGER AS years_pooled,
       sum(n) > 1 AND max(n) = 1 AS returning_by_pooling
FROM years
GROUP BY customer_id, period_id
