SELECT metric_name,
       CASE grouping(project_name, machine_model, machine_vin)
           WHEN 7 THEN 'fleet' WHEN 3 THEN 'project' WHEN 1 THEN 'model' ELSE 'machine' END AS rollup_level,
       project_name, machine_model, machine_vin, count(*) AS sample_rows, count(DISTINCT file_name) AS files,
       min(metric_value) AS min_value, avg(metric_value) AS mean_value, max(metric_value) AS max_value
FROM published_metrics
WHERE metric_name IS NOT NULL AND isfinite(metric_value)
GROUP BY metric_name, ROLLUP (project_name, machine_model, machine_vin)
