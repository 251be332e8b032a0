WITH scales AS (
    SELECT DISTINCT software_program, software_version, common_signal_name AS metric_name, scale_factor, scale_offset
    FROM signal_dictionary
    WHERE isfinite(scale_factor) AND isfinite(scale_offset)
), corrections AS (
    SELECT * FROM scales QUALIFY count(*) OVER (PARTITION BY software_program, software_version, metric_name) = 1
), merged AS (
    SELECT *, if(isfinite(metric_value_raw), metric_value_raw * scale_factor + scale_offset, NULL) AS target,
           target IS NOT NULL
               AND (metric_value IS NULL OR NOT isfinite(metric_value) OR abs(metric_value - target) > 1e-6) AS is_updated,
           if(is_updated, target, metric_value) AS new_value
    FROM published_metrics LEFT JOIN corrections USING (software_program, software_version, metric_name)
)
SELECT project_name, data_year, metric_name, count(*) AS total_rows, count(*) FILTER (is_updated) AS updated_rows,
       sum(new_value) FILTER (isfinite(new_value)) AS value_sum
FROM merged
GROUP BY ALL
