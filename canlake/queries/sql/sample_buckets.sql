SELECT file_name, ats, common_signal_name, downsample_mode, value,
       try_cast(round(ats // 250000 * 0.25, 1) AS DECIMAL(12, 1)) AS "sample"
FROM signal_values
QUALIFY "sample" > min("sample") OVER (PARTITION BY file_name)
