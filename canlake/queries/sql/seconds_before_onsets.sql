-- The rows of forecast_fault_onsets without the risk.
WITH seconds AS (
    SELECT DISTINCT file_name, floor(ats / 1e6)::BIGINT AS epoch_second
    FROM signal_values SEMI JOIN diagnostic_frames USING (file_name)
    WHERE common_signal_name = 'coolant_temp' AND ats IS NOT NULL AND isfinite(value)
), onsets AS (
    SELECT file_name, floor(active_ats / 1e6) AS onset FROM {{active_fault_codes}} WHERE spn = 7300 AND fmi = 0
)
SELECT file_name, epoch_second, count(*) FILTER (onset - epoch_second BETWEEN 1 AND 3) > 0 AS onset_follows,
       log_ts % 5 = 0 AS held_out
FROM seconds JOIN {{name_parts}} USING (file_name) LEFT JOIN onsets USING (file_name)
GROUP BY ALL
