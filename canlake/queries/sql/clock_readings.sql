-- Every time-of-day frame in the log text, with the offset that it would give.
WITH readings AS (
    SELECT *, epoch(try_strptime(
        printf('%04d-%d-%d %d:%d:%d', b6 + 1985::BIGINT, b4, (b5 + 3::BIGINT) // 4, b3, b2, b1 // 4),
        '%Y-%m-%d %H:%M:%S'))::BIGINT AS stated
    FROM {{frames_by_path}} JOIN {{name_parts}} USING (file_name)
    WHERE pgn = '0xFEE6' AND sa = '0x1C' AND rts IS NOT NULL
)
SELECT path, b1, [coalesce(byte, -1) FOR byte IN [b1, b2, b3, b4, b5, b6]] AS bytes,
       file_name, rts AS tick_rts, coalesce(stated, last_second) AS clock_ts,
       CASE WHEN stated IS NOT NULL THEN 'frame' WHEN last_second IS NOT NULL THEN 'name' ELSE 'none' END AS clock_source,
       clock_ts * 1000000 - rts AS offset_us
FROM readings
