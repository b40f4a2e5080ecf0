WITH RECURSIVE ${facts},
active AS (
    SELECT customer_id, date_trunc('week', order_date)::DATE AS monday, count(*) AS n
    FROM facts
    GROUP BY ALL
),
weeks AS (
    SELECT customer_id,
           unnest(
               generate_series(min(monday), (SELECT max(monday) FROM active), INTERVAL 7 DAYS)
           )::DATE AS monday
    FROM active
    GROUP BY customer_id
),
changes AS (
    SELECT CASE WHEN n IS NULL THEN 'idle' WHEN n = 1 THEN 'new' ELSE 'returning' END AS state,
           lead(state) OVER (PARTITION BY customer_id ORDER BY monday) AS next
    FROM weeks LEFT JOIN active USING (customer_id, monday)
),
states AS (SELECT unnest(['idle', 'new', 'returning']) AS state WHERE EXISTS (SELECT 1 FROM facts)),
rates AS (
    SELECT a.state, b.state AS next,
           coalesce(avg((c.next = b.state)::INTEGER), (a.state = b.state)::INTEGER) AS rate
    FROM states a LEFT JOIN changes c USING (state), states b
    GROUP BY a.state, b.state
),
projection AS (
    SELECT 0 AS weeks_ahead, s.state, count(c.state)::DOUBLE AS expected_customers
    FROM states s LEFT JOIN changes c ON c.state = s.state AND c.next IS NULL
    GROUP BY s.state
    UNION ALL
    SELECT weeks_ahead + 1, next, sum(expected_customers * rate)
    FROM projection JOIN rates USING (state)
    WHERE weeks_ahead < 12
    GROUP BY weeks_ahead, next
)
SELECT * FROM projection
