${feed_lines},
incoming AS (SELECT *, 'ok' AS outcome FROM feed_lines),
${applied}
