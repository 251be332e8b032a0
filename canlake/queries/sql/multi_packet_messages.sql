WITH traffic AS (SELECT * FROM can_frames)
SELECT * FROM {{reassembled_messages}}
