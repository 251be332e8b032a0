WITH frames AS (SELECT * FROM can_frames)
SELECT * FROM {{decoded_frames}}
