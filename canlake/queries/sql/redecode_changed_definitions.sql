WITH forms AS (
    SELECT * EXCLUDE (revision_id, changed_at)
    FROM (
        SELECT *, true AS is_new FROM dictionary_history
        UNION ALL SELECT *, false FROM dictionary_history WHERE changed_at <= TIMESTAMPTZ '2024-12-01 00:00:00+00'
    )
    QUALIFY row_number() OVER (PARTITION BY is_new, definition_id ORDER BY changed_at DESC, revision_id DESC) = 1
        AND NOT is_deleted
), frames AS (SELECT * FROM can_frames), affected AS (
    WITH signal_dictionary AS (SELECT * EXCLUDE (is_new) FROM forms GROUP BY ALL HAVING count(*) = 1)
    SELECT file_name FROM {{defined_frames}}
), samples AS (
    WITH signal_dictionary AS (SELECT * FROM forms WHERE is_new)
    SELECT * FROM {{decoded_frames}}
)
SELECT *, file_name IN (SELECT file_name FROM affected) AS redecoded FROM samples
