-- Builds on a relation named bucketed: samples with a bucket.
WITH counted AS (
    SELECT *, count(*) OVER w AS copies, min(ats) OVER w AS first_seen
    FROM bucketed
    WHERE downsample_mode = 'timestamp'
       OR downsample_mode IN ('max', 'median', 'mode', 'first', 'last') AND value IS NOT NULL
    WINDOW w AS (PARTITION BY file_name, common_signal_name, downsample_mode, bucket, value)
)
SELECT file_name, common_signal_name, downsample_mode, bucket,
       CASE downsample_mode
           WHEN 'median' THEN (list(value ORDER BY value)[(count(*) + 1) // 2]
                               + list(value ORDER BY value)[count(*) // 2 + 1]) / 2
           WHEN 'mode' THEN last(value ORDER BY copies, first_seen, value)
           WHEN 'first' THEN first(value ORDER BY ats, value)
           WHEN 'last' THEN last(value ORDER BY ats, value)
           ELSE max(value) END AS value
FROM counted
GROUP BY 1, 2, 3, 4
