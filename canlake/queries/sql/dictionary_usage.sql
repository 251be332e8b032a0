WITH frames AS (SELECT * FROM can_frames), defined AS (
    SELECT software_program, wire_pgn, common_signal_name, count(*) AS definitions FROM signal_dictionary GROUP BY ALL
)
SELECT d.*, count(DISTINCT s.file_name) AS files, count(s.file_name) AS sample_rows,
       count(s.file_name) - count(s.value) AS valueless_rows
FROM defined d
LEFT JOIN {{samples_with_origin}} s
  ON s.software_program = d.software_program AND s.pgn = d.wire_pgn
 AND s.common_signal_name IS NOT DISTINCT FROM d.common_signal_name
GROUP BY ALL
