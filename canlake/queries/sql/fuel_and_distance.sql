WITH fuel AS (
    SELECT file_name, (value + lag(value) OVER w) / 2 * (ats - lag(ats) OVER w) / 3600e6 AS litres
    FROM {{signal_points}}
    WHERE common_signal_name = 'fuel_rate'
    WINDOW w AS (PARTITION BY file_name ORDER BY ats)
    QUALIFY ats - lag(ats) OVER w <= 2000000
), directions AS (
    SELECT file_name, ats, [cos(radians(latitude)) * cos(radians(longitude)),
                            cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS unit
    FROM {{position_fixes}}
), moves AS (
    SELECT file_name, 2 * 6371000 * asin(least(1, list_distance(unit, lag(unit) OVER w) / 2)) AS metres
    FROM directions
    WINDOW w AS (PARTITION BY file_name ORDER BY ats)
    QUALIFY ats - lag(ats) OVER w <= 2000000
)
SELECT *
FROM (SELECT DISTINCT file_name FROM signal_values)
LEFT JOIN (SELECT file_name, sum(litres) AS fuel_litres FROM fuel GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_name, sum(metres) AS distance_m FROM moves GROUP BY ALL) USING (file_name)
