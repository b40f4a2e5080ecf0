WITH ${facts},
${dated_lines},
s AS (
    SELECT order_date, city_id, count(*) AS n, sum(amount) AS total FROM dated_lines GROUP BY ALL
),
f AS (
    SELECT order_date, city_id, count(*) AS n, sum(payment_amount) AS total FROM facts GROUP BY ALL
)
SELECT order_date, city_id,
       coalesce(s.n, 0) AS staging_lines,
       coalesce(f.n, 0) AS fact_count,
       coalesce(s.total, 0)::DECIMAL(20, 2) AS staging_revenue,
       coalesce(f.total, 0)::DECIMAL(20, 2) AS fact_revenue,
       (fact_revenue - staging_revenue)::DECIMAL(20, 2) AS revenue_gap,
       CASE WHEN f.n IS NULL THEN 'only_staging'
            WHEN s.n IS NULL THEN 'only_facts'
            WHEN s.n = f.n AND revenue_gap = 0 THEN 'match'
            ELSE 'differs' END AS state
FROM s FULL JOIN f USING (order_date, city_id)
