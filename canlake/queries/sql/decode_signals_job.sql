WITH frames AS (
    SELECT * FROM can_frames WHERE file_name IN (SELECT file_name FROM {{unprocessed_files}} WHERE next_stage = 'parsed')
)
SELECT * FROM {{decoded_frames}}
