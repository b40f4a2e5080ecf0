-- lower() maps letter by letter, so Unicode's rules for İ and for a final Σ are spelled out.
WITH RECURSIVE identities AS (
    SELECT DISTINCT customer_id, city_id,
           nullif(lower(regexp_replace(
               replace(trim(COLUMNS('first_name|last_name'), ' '), 'İ', 'i' || chr(775)),
               '(\pL)Σ(\PL|$)', '\1ς\2', 'g'
           )), '')
    FROM user_order_log
),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM identities a JOIN identities b USING (first_name, last_name, city_id)
),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM identities
    UNION
    SELECT customer_id, b FROM reached JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
