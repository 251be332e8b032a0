WITH readings AS (
    SELECT DISTINCT file_name, ats, b1, b2, b3, b4, b5, b6
    FROM can_frames
    WHERE pgn = '0xFEE6' AND sa = '0x1C' AND list_count([ats, b1, b2, b3, b4, b5, b6]) = 7
), turnovers AS (
    SELECT file_name, ats, row_number() OVER w AS place,
           epoch_us(try_strptime(
               printf('%04d-%d-%d %d:%d:%d', b6 + 1985::BIGINT, b4, (b5 + 3::BIGINT) // 4, b3, b2, b1 // 4),
               '%Y-%m-%d %H:%M:%S')) - ats AS error
    FROM readings
    WINDOW w AS (PARTITION BY file_name ORDER BY ats, b1, b2, b3, b4, b5, b6)
    QUALIFY b1 % 4 = 0 AND b1 <> lag(b1) OVER w AND error IS NOT NULL
)
SELECT file_name, count(*) AS turnovers,
       arg_min(error, place) AS first_error_us, arg_max(error, place) AS last_error_us,
       max(abs(error)) AS max_abs_error_us,
       1e6 * (last_error_us - first_error_us) / nullif(max(ats) - min(ats), 0) AS drift_ppm
FROM turnovers
GROUP BY file_name
