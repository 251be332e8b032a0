-- The rows of activity_classifier without the prediction.
WITH seconds AS (
    SELECT file_name, epoch_second FROM {{second_levels}}
    WHERE common_signal_name IN ('engine_speed', 'ground_speed')
    GROUP BY ALL
    HAVING count(*) = 2
)
SELECT s.file_name, epoch_second, arg_min(activity, label_id) AS marked_activity,
       coalesce(min(label_id) % 5 = 0, false) AS held_out
FROM seconds s
LEFT JOIN activity_labels l
  ON l.file_name = s.file_name AND activity IS NOT NULL
 AND epoch_second * 1000000 + 500000 BETWEEN start_ats AND end_ats - 1
GROUP BY ALL
