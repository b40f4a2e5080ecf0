-- Needs `incoming` with an outcome. The lines that whole-file loads keep and apply.
${fitted},
kept AS (
    SELECT * FROM fitted
    QUALIFY outcome != 'ok' OR line_id = min(line_id) OVER (PARTITION BY increment_date, uniq_id)
),
applied AS (
    SELECT * FROM kept WHERE increment_date NOT IN (SELECT increment_date FROM kept WHERE faulty)
)
