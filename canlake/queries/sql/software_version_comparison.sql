WITH machine_means AS (
    SELECT software_program, metric_name, software_version, machine_vin, avg(metric_value) AS machine_mean
    FROM published_metrics
    WHERE software_program IS NOT NULL AND metric_name IS NOT NULL AND isfinite(metric_value)
      AND regexp_full_match(software_version, '\d{1,9}\.\d{1,9}\.\d{1,9}')
    GROUP BY ALL
), versions AS (
    SELECT software_program, metric_name, software_version, count(*) AS machines, avg(machine_mean) AS mean_value
    FROM machine_means
    GROUP BY ALL
)
SELECT *, lag(software_version) OVER w AS previous_version, lag(mean_value) OVER w AS previous_mean
FROM versions
WINDOW w AS (PARTITION BY software_program, metric_name ORDER BY split(software_version, '.')::INTEGER[], software_version)
