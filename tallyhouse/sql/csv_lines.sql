-- Needs `records`. Each line as an order line, with its outcome.
named AS (
    SELECT l.line_id, increment_date,
           h.well_quoted
           AND len(h.fields) = len(list_distinct(h.fields))
           AND list_sort([f FOR f IN h.fields IF f != 'status']) = [
               'city_id', 'city_name', 'customer_id', 'date_time', 'first_name', 'id', 'item_id',
               'item_name', 'last_name', 'payment_amount', 'quantity', 'uniq_id'
           ] AS good_header,
           l.well_quoted AND len(l.fields) = len(h.fields) AS complete,
           l.fields[list_position(h.fields, 'uniq_id')] AS uniq_id,
           l.fields[list_position(h.fields, 'date_time')] AS date_time,
           l.fields[list_position(h.fields, 'city_id')] AS city_id,
           l.fields[list_position(h.fields, 'city_name')] AS city_name,
           l.fields[list_position(h.fields, 'customer_id')] AS customer_id,
           l.fields[list_position(h.fields, 'first_name')] AS first_name,
           l.fields[list_position(h.fields, 'last_name')] AS last_name,
           l.fields[list_position(h.fields, 'item_id')] AS item_id,
           l.fields[list_position(h.fields, 'item_name')] AS item_name,
           l.fields[list_position(h.fields, 'quantity')] AS quantity,
           l.fields[list_position(h.fields, 'payment_amount')] AS payment_amount,
           if('status' IN h.fields, l.fields[list_position(h.fields, 'status')], 'shipped')
               AS status
    FROM records l
    JOIN records h ON h.increment_id = l.increment_id AND h.line_id IS NULL
    JOIN increment_files ON increment_files.increment_id = l.increment_id
    WHERE l.line_id IS NOT NULL
),
readable AS (
    SELECT line_id, uniq_id, try_cast(date_time AS TIMESTAMP) AS date_time,
           try_cast(city_id AS BIGINT) AS city_id, city_name,
           try_cast(customer_id AS BIGINT) AS customer_id, first_name, last_name,
           try_cast(item_id AS BIGINT) AS item_id, item_name,
           try_cast(quantity AS BIGINT) AS quantity,
           try_cast(payment_amount AS DECIMAL(12, 2)) AS payment_amount, status
    FROM named n
    WHERE good_header AND complete
      AND list_bool_and([
          v IS NULL OR regexp_full_match(v, '-?[0-9]+(\.0)?') AND try_cast(v AS BIGINT) IS NOT NULL
          FOR v IN [n.city_id, n.customer_id, n.item_id, n.quantity]
      ])
      AND (
          n.payment_amount IS NULL
          OR regexp_full_match(n.payment_amount, '-?[0-9]+(\.[0-9]+)?')
          AND abs(try_cast(n.payment_amount AS DECIMAL(38, 2))) < 10000000000
      )
      AND (
          n.date_time IS NULL
          OR regexp_full_match(n.date_time, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND year(try_cast(n.date_time AS TIMESTAMP)) > 0
      )
),
incoming AS (
    SELECT named.line_id, increment_date,
           CASE WHEN NOT good_header THEN 'bad_header'
                WHEN readable.line_id IS NULL THEN 'malformed'
                ELSE 'ok' END AS outcome,
           readable.* EXCLUDE (line_id)
    FROM named LEFT JOIN readable ON readable.line_id = named.line_id
)
