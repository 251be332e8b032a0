WITH others AS (
    SELECT file_name, ats, common_signal_name, value
    FROM signal_values
    WHERE coalesce(common_signal_name, '') NOT IN ('latitude', 'longitude')
), tags AS (
    SELECT s.file_name, s.ats, f.ats AS fix_ats, latitude, longitude
    FROM (SELECT DISTINCT file_name, ats FROM others) s
    ASOF JOIN {{position_fixes}} f ON f.file_name = s.file_name AND s.ats >= f.ats
    WHERE s.ats - f.ats <= 2000000
)
SELECT * FROM others LEFT JOIN tags USING (file_name, ats)
