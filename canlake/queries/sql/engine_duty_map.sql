WITH levels AS (
    SELECT machine_model,
           median(metric_value) FILTER (metric_name = 'engine_speed') AS engine_speed,
           median(metric_value) FILTER (metric_name = 'engine_load') AS engine_load
    FROM published_metrics
    WHERE isfinite(metric_value)
    GROUP BY machine_model, file_name, utc_epoch // 1000000 - (utc_epoch % 1000000 < 0)::INTEGER
)
SELECT machine_model, floor(engine_speed / 100)::BIGINT * 100 AS speed_from,
       floor(engine_load / 10)::BIGINT * 10 AS load_from,
       count(*) AS seconds_in_band, count(*) / sum(count(*)) OVER (PARTITION BY machine_model) AS share
FROM levels
WHERE engine_speed IS NOT NULL AND engine_load IS NOT NULL
GROUP BY 1, 2, 3
