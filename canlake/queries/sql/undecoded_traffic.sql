WITH frames AS (SELECT * FROM can_frames), decodable AS (
    SELECT DISTINCT (file_name, software_program, alias, pgn, cmd1, cmd2, cmd3) AS kind FROM {{defined_frames}}
)
SELECT software_program, pgn, count(*) AS frame_rows,
       count(*) FILTER (kind IS NULL) AS undecoded_rows,
       count(DISTINCT file_name) FILTER (kind IS NULL) AS undecoded_files
FROM {{aliased_frames}}
LEFT JOIN decodable ON kind IS NOT DISTINCT FROM (file_name, software_program, alias, pgn, cmd1, cmd2, cmd3)
GROUP BY ALL
