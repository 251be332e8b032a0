SELECT file_name, common_signal_name, ats, max(value) AS value
FROM signal_values
WHERE common_signal_name IS NOT NULL AND ats IS NOT NULL AND isfinite(value)
GROUP BY ALL
