-- New rows have a null id: any unused id above the stored ones will do.
WITH ${dated_lines}
SELECT * FROM f_sales
UNION ALL
SELECT NULL, date_id, item_id, customer_id, city_id, quantity, amount
FROM dated_lines SEMI JOIN d_customer USING (customer_id) SEMI JOIN d_item USING (item_id)
