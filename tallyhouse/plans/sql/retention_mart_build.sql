WITH ${facts},
sales AS (SELECT order_date, customer_id, item_id, payment_amount AS amount FROM facts)
${mart_rows}
