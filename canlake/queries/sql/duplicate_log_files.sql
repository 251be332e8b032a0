WITH logs AS (SELECT path, list(value ORDER BY line_no) AS content FROM asc_lines GROUP BY path)
SELECT path, min(path) OVER w AS original_path, count(*) OVER w AS copies, len(content) AS line_count
FROM logs
WINDOW w AS (PARTITION BY content)
QUALIFY copies > 1
