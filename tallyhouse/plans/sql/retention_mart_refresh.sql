WITH ${dated_lines},
sales AS (SELECT order_date, customer_id, item_id, amount FROM dated_lines)
${mart_rows}
