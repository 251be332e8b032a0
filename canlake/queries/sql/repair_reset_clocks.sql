WITH anchors AS (
    SELECT file_name, coalesce(min(ats) FILTER (pgn = '0xFEE6' AND sa = '0x1C' AND b1 % 4 = 0), min(ats)) AS anchor
    FROM can_frames
    GROUP BY file_name
), outcomes AS (
    SELECT file_name,
           CASE WHEN year(make_timestamp(anchor)) IS DISTINCT FROM 1985 THEN 'kept'
                WHEN last_second >= epoch(DATE '1986-01-01') THEN 'repaired' ELSE 'unrepairable' END AS outcome,
           if(outcome = 'repaired', last_second * 1000000 - anchor, 0) AS shift_us
    FROM anchors JOIN {{name_parts}} USING (file_name)
), frames AS (
    SELECT * REPLACE (ats + shift_us AS ats) FROM can_frames JOIN outcomes USING (file_name)
)
SELECT * FROM outcomes JOIN {{frame_checksums}} USING (file_name)
