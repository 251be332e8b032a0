SELECT *, count(*) OVER w AS window_points, avg(value) OVER w AS mean_value,
       min(value) OVER w AS min_value, max(value) OVER w AS max_value
FROM {{signal_points}}
WINDOW w AS (PARTITION BY file_name, common_signal_name ORDER BY ats RANGE BETWEEN 4999999 PRECEDING AND CURRENT ROW)
