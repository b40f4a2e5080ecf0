WITH ${dated_lines},
accounts AS (
    SELECT date_trunc('month', min(order_date))::DATE AS month_start,
           row_number() OVER (PARTITION BY group_id ORDER BY min(order_date)) > 1 AS is_second
    FROM dated_lines JOIN (${duplicate_account_groups}) USING (customer_id)
    GROUP BY customer_id, group_id
)
SELECT month_start,
       count(*) AS new_accounts,
       count(*) FILTER (NOT is_second) AS new_people,
       count(*) FILTER (is_second) AS second_accounts,
       avg(is_second::INTEGER) AS second_account_share
FROM accounts
GROUP BY month_start
