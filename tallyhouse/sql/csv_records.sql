-- The fields of each header and line.
texts AS (
    SELECT line_id, increment_id, line_text AS text FROM increment_lines WHERE line_text != ''
    UNION ALL
    SELECT NULL, increment_id, header_text FROM increment_files
),
split_records AS (
    SELECT line_id, increment_id,
           regexp_full_match(',' || text, '(,("([^"]|"")*"|[^",\r\n]*))+') AS well_quoted,
           [
               nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",]*)', 1)
           ] AS fields
    FROM texts
)
