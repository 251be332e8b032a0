WITH delivered AS {{frames_on_absolute_time}}, frames AS (
    SELECT * FROM delivered
    UNION ALL SELECT * FROM can_frames ANTI JOIN delivered USING (file_name)
)
SELECT file_name,
       CASE WHEN file_name NOT IN (SELECT file_name FROM delivered) THEN 'kept'
            WHEN file_name IN (SELECT file_name FROM can_frames) THEN 'replaced' ELSE 'added' END AS outcome,
       * EXCLUDE (file_name)
FROM {{frame_checksums}}
