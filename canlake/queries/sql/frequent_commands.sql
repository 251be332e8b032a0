SELECT pgn, sa, cmd3, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM can_frames
WHERE cmd3 <> 'None'
GROUP BY 1, 2, 3
QUALIFY estimated_rows >= 0.0015 * total_rows
