SELECT pgn, sa, count(*) AS gaps, min(gap) AS min_gap_us, median(gap::DOUBLE) AS median_gap_us,
       list(gap ORDER BY gap)[(99 * count(*) + 99) // 100] AS p99_gap_us, max(gap) AS max_gap_us
FROM {{message_gaps}}
GROUP BY pgn, sa
