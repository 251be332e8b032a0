WITH delivered AS {{frames_on_absolute_time}}, frames AS (
    SELECT * FROM delivered
    UNION ALL SELECT * FROM can_frames ANTI JOIN delivered USING (file_name)
), samples AS {{decoded_frames}}, stored AS (
    SELECT file_name, 'frames' AS store_name, ats FROM frames
    UNION ALL SELECT file_name, 'signals', ats FROM samples
    UNION ALL SELECT DISTINCT file_name, 'wide', time_stamp::BIGINT * 1000000 FROM {{wide_cells}}
    UNION ALL SELECT file_name, 'published', ats FROM samples JOIN {{name_assignments}} USING (file_name)
              WHERE ats IS NOT NULL
), extents AS (
    SELECT file_name, store_name, count(*) AS n, min(ats) AS first_us, max(ats) AS last_us FROM stored GROUP BY ALL
)
SELECT file_name, store_name, outcome, coalesce(n, 0) AS stored_rows, first_us, last_us
FROM (
    SELECT file_name, unnest(['frames', 'signals', 'wide', 'published']) AS store_name, outcome
    FROM {{replace_redelivered_files}}
)
LEFT JOIN extents USING (file_name, store_name)
