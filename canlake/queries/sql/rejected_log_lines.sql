WITH matched AS (
    SELECT *, regexp_extract(value, '\d+\.\d+\s+\d+\s+(\w\w)\w{6}x\s+[RT]x\s+\w\s+\d', 1) AS lead_digits FROM asc_lines
)
SELECT path, line_no,
       CASE WHEN regexp_matches(value, '^(date|base|internal|Begin)') THEN 'header'
            WHEN regexp_full_match(value, '[[:space:]]*') THEN 'blank'
            WHEN lead_digits = '' THEN 'no_frame'
            WHEN NOT regexp_full_match(lead_digits, '[0-9a-fA-F]{2}') THEN 'bad_priority' END AS reason,
       value
FROM matched
WHERE reason IS NOT NULL
