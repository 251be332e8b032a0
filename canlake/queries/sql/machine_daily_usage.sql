WITH samples AS (
    SELECT *, utc_epoch // 1000000 - (utc_epoch % 1000000 < 0)::INTEGER AS epoch_second,
           if(isfinite(metric_value), metric_value, NULL) AS level
    FROM published_metrics
)
SELECT machine_vin, local_ts::DATE AS local_day, count(DISTINCT file_name) AS files,
       count(DISTINCT epoch_second) AS logged_seconds,
       count(DISTINCT epoch_second) FILTER (metric_name = 'engine_speed' AND level > 0) AS running_seconds,
       count(DISTINCT epoch_second) FILTER (metric_name = 'ground_speed' AND level >= 1) AS moving_seconds,
       max(level) FILTER (metric_name = 'engine_hours') AS engine_hours
FROM samples
GROUP BY ALL
