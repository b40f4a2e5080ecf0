WITH ${feed_lines},
incoming AS (SELECT * FROM feed_lines),
${fitted},
applied AS (SELECT * FROM fitted WHERE NOT faulty),
${staged}
SELECT * FROM staged
