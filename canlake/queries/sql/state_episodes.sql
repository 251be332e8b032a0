WITH steps AS (
    SELECT *, coalesce(lag(value) OVER w <> value OR ats - lag(ats) OVER w > 2000000, true) AS begins,
           if(lead(ats) OVER w - ats <= 2000000, lead(value) OVER w, NULL) AS then_value
    FROM {{signal_points}}
    WHERE common_signal_name IN ('gear', 'pto_state', 'torque_mode')
    WINDOW w AS (PARTITION BY file_name, common_signal_name ORDER BY ats)
), numbered AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY file_name, common_signal_name ORDER BY ats) AS episode FROM steps
)
SELECT file_name, common_signal_name, min(ats) AS start_ats, max(ats) AS end_ats, min(value) AS state_value,
       count(*) AS points, last(then_value ORDER BY ats) AS next_value
FROM numbered
GROUP BY file_name, common_signal_name, episode
