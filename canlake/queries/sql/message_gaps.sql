SELECT file_name, net, pgn, sa,
       lag(ats) OVER (PARTITION BY file_name, net, pgn, sa ORDER BY ats) AS gap_start_ats,
       ats AS gap_end_ats, ats - gap_start_ats AS gap
FROM (SELECT DISTINCT file_name, net, pgn, sa, ats FROM can_frames WHERE ats IS NOT NULL)
QUALIFY gap IS NOT NULL
