WITH ${csv_records},
records AS (FROM split_records),
${csv_lines}
SELECT * FROM incoming
