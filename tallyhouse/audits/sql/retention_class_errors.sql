WITH ${facts},
${dated_lines},
stored AS (
    SELECT customer_id, week(order_date) AS week, count(*) > 1 AS returns FROM facts GROUP BY ALL
),
actual AS (
    SELECT customer_id, week(order_date) AS week, count(*) > 1 AS returns
    FROM dated_lines
    WHERE order_date IN (SELECT order_date FROM facts)
    GROUP BY ALL
)
SELECT week::INTEGER AS period_id,
       count(*) FILTER (NOT stored.returns) AS new_customers,
       count(*) FILTER (stored.returns) AS returning_customers,
       count(*) FILTER (NOT stored.returns AND actual.returns) AS wrongly_new,
       count(*) FILTER (stored.returns AND NOT actual.returns) AS wrongly_returning,
       count(*) FILTER (stored.returns IS NULL) AS without_facts,
       count(*) FILTER (actual.returns IS NULL) AS without_lines
FROM stored FULL JOIN actual USING (customer_id, week)
GROUP BY week
