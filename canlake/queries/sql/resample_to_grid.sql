WITH points AS {{signal_points}}, grid AS (
    SELECT DISTINCT file_name, common_signal_name, ats // 1000000 + unnest(range(4)) AS epoch_second FROM points
), timed AS (
    SELECT *, epoch_second * 1000000 AS t FROM grid
)
SELECT g.file_name, g.common_signal_name, epoch_second, a.value AS held_value, t - a.ats AS age_us,
       CASE WHEN a.ats = t THEN a.value
            WHEN b.ats - a.ats <= 3000000 THEN a.value + (b.value - a.value) * (t - a.ats) / (b.ats - a.ats)
       END AS linear_value
FROM timed g
ASOF JOIN points a ON a.file_name = g.file_name AND a.common_signal_name = g.common_signal_name AND t >= a.ats
ASOF LEFT JOIN points b ON b.file_name = g.file_name AND b.common_signal_name = g.common_signal_name AND t <= b.ats
WHERE t - a.ats < 3000000
