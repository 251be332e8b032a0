SELECT file_name, ats // 1000000 - (ats % 1000000 < 0)::INTEGER AS epoch_second,
       common_signal_name, median(value) AS level
FROM signal_values
WHERE ats IS NOT NULL AND common_signal_name IS NOT NULL AND isfinite(value)
GROUP BY ALL
