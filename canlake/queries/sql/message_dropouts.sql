WITH dropouts AS (
    SELECT * EXCLUDE (gap), median(gap::DOUBLE) OVER w AS median_gap_us
    FROM {{message_gaps}}
    WINDOW w AS (PARTITION BY file_name, net, pgn, sa)
    QUALIFY count(*) OVER w >= 5 AND gap > 1.5 * median_gap_us
)
SELECT *, (SELECT count(DISTINCT ats) FROM can_frames f
           WHERE f.file_name = d.file_name AND f.net = d.net AND ats > gap_start_ats AND ats < gap_end_ats) AS other_instants
FROM dropouts d
