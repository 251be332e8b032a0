SELECT file_name, ats,
       max(value) FILTER (common_signal_name = 'latitude') AS latitude,
       max(value) FILTER (common_signal_name = 'longitude') AS longitude
FROM signal_values
WHERE ats IS NOT NULL AND isfinite(value) AND raw_value <> 4294967295
GROUP BY file_name, ats
HAVING latitude IS NOT NULL AND longitude IS NOT NULL
