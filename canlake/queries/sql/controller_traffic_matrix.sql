SELECT sa, CASE WHEN length(pgn) >= 4 AND pgn[-4] <> 'F' THEN '0x' || right(pgn, 2) END AS da,
       count(*) AS frame_rows, count(DISTINCT pgn) AS message_types, count(DISTINCT file_name) AS files,
       count(*) / sum(count(*)) OVER (PARTITION BY sa) AS share_of_source
FROM can_frames
GROUP BY 1, 2
