SELECT file_name, count(*) AS frame_rows, min(ats) AS first_ats, max(ats) AS last_ats,
       floor(first_ats / 1e6)::BIGINT - last_second AS seconds_ahead,
       CASE WHEN first_ats IS NULL THEN 'untimed'
            WHEN last_second IS NULL THEN 'unstamped'
            WHEN seconds_ahead < -86400 THEN 'early'
            WHEN seconds_ahead > 86400 THEN 'late'
            ELSE 'ok' END AS status
FROM can_frames
JOIN {{name_parts}} USING (file_name)
GROUP BY file_name, last_second
