WITH frames AS (
    SELECT DISTINCT file_name, ats, net, pgn, sa, [b1, b2, b3, b4, b5, b6, b7, b8]::VARCHAR AS payload
    FROM can_frames
    WHERE ats IS NOT NULL AND b1 IS NOT NULL
), forwarded AS (
    SELECT file_name, pgn, origin.net AS from_net, f.net AS to_net, f.ats - origin.ats AS delay
    FROM frames f JOIN frames origin USING (file_name, pgn, sa, payload)
    WHERE origin.net <> f.net AND f.ats - origin.ats BETWEEN 1 AND 2000
    QUALIFY row_number() OVER (PARTITION BY file_name, pgn, sa, payload, f.ats, f.net ORDER BY delay, origin.net) = 1
)
SELECT file_name, pgn, from_net, to_net, count(*) AS forwarded_frames,
       min(delay) AS min_delay_us, avg(delay) AS mean_delay_us, max(delay) AS max_delay_us
FROM forwarded
GROUP BY ALL
