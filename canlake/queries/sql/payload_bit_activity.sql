WITH frames AS (
    SELECT DISTINCT file_name, net, pgn, sa, ats, [b1, b2, b3, b4, b5, b6, b7, b8] AS bytes
    FROM can_frames
    WHERE ats IS NOT NULL AND len([byte FOR byte IN [b1, b2, b3, b4, b5, b6, b7, b8] IF byte BETWEEN 0 AND 255]) = 8
), steps AS (
    SELECT pgn, bytes, lag(bytes) OVER (PARTITION BY file_name, net, pgn, sa ORDER BY ats, bytes) AS earlier FROM frames
), bits AS (
    SELECT pgn, bit_index,
           (bytes[bit_index // 8 + 1] >> (bit_index % 8)) & 1 AS bit_now,
           (earlier[bit_index // 8 + 1] >> (bit_index % 8)) & 1 AS bit_before
    FROM (SELECT *, unnest(range(64))::INTEGER AS bit_index FROM steps)
)
SELECT pgn, bit_index, count(*) AS frame_rows,
       count(*) FILTER (bit_now = 1) AS ones, count(*) FILTER (bit_now <> bit_before) AS flips
FROM bits
GROUP BY ALL
