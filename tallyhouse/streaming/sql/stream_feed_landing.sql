WITH ${feed_lines}
SELECT * EXCLUDE (has_status, id) FROM feed_lines
