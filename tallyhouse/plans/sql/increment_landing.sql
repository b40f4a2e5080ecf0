SELECT f.increment_id,
       increment_date,
       'increment_date=' || increment_date AS folder,
       count(line_text) AS line_count,
       coalesce(sum(length(line_text)), 0)::BIGINT AS char_count,
       increment_date = (SELECT max(increment_date) FROM increment_files) AS is_latest
FROM increment_files f
LEFT JOIN increment_lines l ON l.increment_id = f.increment_id AND line_text != ''
GROUP BY f.increment_id, increment_date
