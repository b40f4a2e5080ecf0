WITH earlier AS (${retention_mart_build}),
later AS (
    WITH ${facts},
    ${dated_lines},
    sales AS (
        SELECT order_date, customer_id, item_id, payment_amount AS amount FROM facts
        UNION ALL
        SELECT order_date, customer_id, item_id, amount
        FROM dated_lines ANTI JOIN f_sales USING (date_id)
    )
    ${mart_rows}
)
SELECT changed.*, if(earlier.item_id IS NULL, 'insert', 'update') AS action
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) changed
LEFT JOIN earlier USING (period_name, item_id)
