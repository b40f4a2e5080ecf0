WITH ${facts},
days AS (
    SELECT date_id, order_date AS d,
           count(*) AS fact_count,
           coalesce(sum(payment_amount), 0)::DECIMAL(20, 2) AS total_revenue,
           sum(least(payment_amount, 0))::DECIMAL(20, 2) AS refund_amount
    FROM facts
    GROUP BY ALL
)
SELECT date_id, d AS date_actual, epoch(d)::BIGINT AS epoch,
       day(d) || coalesce(if(day(d) // 10 = 1, NULL, ['st', 'nd', 'rd'][day(d) % 10]), 'th')
           AS day_suffix,
       dayname(d) AS day_name, isodow(d)::INTEGER AS day_of_week, day(d)::INTEGER AS day_of_month,
       (1 + datediff('day', date_trunc('quarter', d), d))::INTEGER AS day_of_quarter,
       dayofyear(d)::INTEGER AS day_of_year, ceil(day(d) / 7)::INTEGER AS week_of_month,
       week(d)::INTEGER AS week_of_year, strftime(d, '%G-W%V-%u') AS week_of_year_iso,
       month(d)::INTEGER AS month_actual, monthname(d) AS month_name,
       strftime(d, '%b') AS month_name_abbreviated, quarter(d)::INTEGER AS quarter_actual,
       ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
       year(d)::INTEGER AS year_actual,
       date_trunc('week', d)::DATE AS first_day_of_week, first_day_of_week + 6 AS last_day_of_week,
       make_date(year(d), month(d), 1) AS first_day_of_month, last_day(d) AS last_day_of_month,
       make_date(year(d), 3 * quarter(d) - 2, 1) AS first_day_of_quarter,
       last_day(make_date(year(d), 3 * quarter(d), 1)) AS last_day_of_quarter,
       make_date(year(d), 1, 1) AS first_day_of_year,
       make_date(year(d), 12, 31) AS last_day_of_year,
       strftime(d, '%m%Y') AS mmyyyy, strftime(d, '%m%d%Y') AS mmddyyyy,
       isodow(d) > 5 AS weekend_indr,
       fact_count, total_revenue, refund_amount
FROM days
