WITH samples AS (
    SELECT *, if(ats IS NOT NULL AND isfinite(value), value, NULL) AS usable,
           min(usable) OVER w < max(usable) OVER w AS is_contradicted
    FROM signal_values
    WINDOW w AS (PARTITION BY file_name, common_signal_name, ats)
)
SELECT file_name, common_signal_name, count(*) AS sample_rows,
       count(*) FILTER (ats IS NULL) AS untimed_rows,
       count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS valueless_rows,
       count(DISTINCT ats) FILTER (usable IS NOT NULL) AS instants,
       count(DISTINCT ats) FILTER (is_contradicted) AS conflicting_instants,
       min(usable) AS min_value, max(usable) AS max_value,
       instants >= 10 AND min_value = max_value AS is_stuck
FROM samples
GROUP BY 1, 2
