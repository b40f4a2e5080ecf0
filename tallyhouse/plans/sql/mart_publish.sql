WITH shapes (table_name, column_count) AS (
    VALUES ('mart.d_city', 3), ('mart.d_customer', 5), ('mart.d_item', 3), ('mart.f_sales', 7),
           ('mart.d_calendar', 29), ('mart.f_customer_retention_mv', 9)
),
publications (publication) AS (VALUES (1), (2)),
marts AS (
    SELECT 1 AS publication, * FROM (${retention_mart_build})
    UNION ALL SELECT 2, * FROM (${retention_mart_refresh})
),
every_row (publication, table_name, amount) AS (
    SELECT 1, 'mart.f_sales', payment_amount FROM f_sales
    UNION ALL SELECT 2, 'mart.f_sales', payment_amount FROM (${sales_fact_rebuild})
    UNION ALL SELECT publication, 'mart.d_city', 0 FROM publications, d_city
    UNION ALL SELECT publication, 'mart.d_customer', 0 FROM publications, d_customer
    UNION ALL SELECT publication, 'mart.d_item', 0 FROM publications, d_item
    UNION ALL SELECT publication, 'mart.d_calendar', 0 FROM publications, range(29220)
    UNION ALL
    SELECT publication, 'mart.f_customer_retention_mv',
           coalesce(new_customers_revenue, 0) + coalesce(returning_customers_revenue, 0)
    FROM marts
)
SELECT publication, table_name, column_count, count(every_row.table_name) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM (FROM publications, shapes) LEFT JOIN every_row USING (publication, table_name)
GROUP BY ALL
