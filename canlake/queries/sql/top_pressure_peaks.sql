WITH peaks AS (
    SELECT machine_vin, file_name, utc_epoch, metric_value
    FROM published_metrics
    WHERE metric_name = 'hydraulic_pressure' AND isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY machine_vin, file_name ORDER BY metric_value DESC, utc_epoch) = 1
)
SELECT machine_vin,
       (row_number() OVER (PARTITION BY machine_vin ORDER BY metric_value DESC, utc_epoch, file_name))::INTEGER AS peak_rank,
       file_name, utc_epoch, metric_value AS peak_value
FROM peaks
QUALIFY peak_rank <= 3
