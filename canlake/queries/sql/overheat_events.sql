WITH points AS {{signal_points}}, coolant AS (
    SELECT *, count(*) FILTER (value < 103) OVER w AS spell,
           last_value(CASE WHEN value >= 105 THEN true WHEN value < 103 THEN false END IGNORE NULLS) OVER w AS is_hot,
           lead(ats) OVER w IS NULL AS is_last
    FROM points
    WHERE common_signal_name = 'coolant_temp'
    WINDOW w AS (PARTITION BY file_name ORDER BY ats)
), spells AS (
    SELECT file_name, min(ats) AS start_ats, max(ats) AS end_ats, max(value) AS peak_temp, bool_or(is_last) AS still_open
    FROM coolant
    WHERE is_hot
    GROUP BY file_name, spell
)
SELECT *, (SELECT avg(value) FROM points p
           WHERE p.file_name = s.file_name AND common_signal_name = 'engine_load'
             AND ats BETWEEN start_ats AND end_ats) AS mean_engine_load
FROM spells s
