-- Each record of the archived files as a list of fields, beside its file's header. Quotes must be balanced.
WITH lines AS (
    SELECT file_id, line_no, regexp_replace(line_text, '\r$', '') AS text,
           coalesce(sum(length(line_text) - length(replace(line_text, '"', ''))) OVER earlier, 0) % 2 = 0 AS starts
    FROM feed_lines
    WINDOW earlier AS (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), records AS (
    SELECT file_id, record_no, string_agg(text, chr(10) ORDER BY line_no) AS text
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY file_id ORDER BY line_no) AS record_no FROM lines)
    GROUP BY ALL
), split AS (
    SELECT file_id, record_no,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM records
    WHERE text <> ''
)
SELECT file_id, record_no, fields, first(fields) OVER in_file AS header, row_number() OVER in_file > 1 AS is_data
FROM split
WINDOW in_file AS (PARTITION BY file_id ORDER BY record_no)
