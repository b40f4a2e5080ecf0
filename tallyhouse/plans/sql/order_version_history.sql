WITH ${states},
compared AS (
    SELECT s.*, if(s.nth = 1, '', concat_ws(',',
        if(s.date_time IS DISTINCT FROM p.date_time, 'date_time', NULL),
        if(s.city_id IS DISTINCT FROM p.city_id, 'city_id', NULL),
        if(s.city_name IS DISTINCT FROM p.city_name, 'city_name', NULL),
        if(s.customer_id IS DISTINCT FROM p.customer_id, 'customer_id', NULL),
        if(s.first_name IS DISTINCT FROM p.first_name, 'first_name', NULL),
        if(s.last_name IS DISTINCT FROM p.last_name, 'last_name', NULL),
        if(s.item_id IS DISTINCT FROM p.item_id, 'item_id', NULL),
        if(s.item_name IS DISTINCT FROM p.item_name, 'item_name', NULL),
        if(s.quantity IS DISTINCT FROM p.quantity, 'quantity', NULL),
        if(s.payment_amount IS DISTINCT FROM p.payment_amount, 'payment_amount', NULL),
        if(s.status IS DISTINCT FROM p.status, 'status', NULL)
    )) AS changed_columns
    FROM states s LEFT JOIN states p ON p.uniq_id = s.uniq_id AND p.nth = s.nth - 1
)
SELECT uniq_id,
       (row_number() OVER by_day)::INTEGER AS version_no,
       increment_date AS valid_from,
       lead(increment_date) OVER by_day AS valid_to,
       changed_columns, quantity, payment_amount, status
FROM compared
WHERE nth = 1 OR changed_columns != ''
WINDOW by_day AS (PARTITION BY uniq_id ORDER BY nth)
