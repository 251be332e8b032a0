WITH traffic AS (SELECT * FROM diagnostic_frames), payloads AS (
    SELECT file_name, net, sa, ats, [b1, b2, b3, b4, b5, b6] AS bytes
    FROM traffic
    WHERE pgn = '0xFECA' AND ats IS NOT NULL
      AND len([byte FOR byte IN [b1, b2, b3, b4, b5, b6] IF byte BETWEEN 0 AND 255]) = 6
    UNION ALL
    SELECT file_name, net, sa, ats, [('0x' || pair)::INTEGER FOR pair IN regexp_extract_all(payload_hex, '..')]
    FROM {{reassembled_messages}}
    WHERE target_pgn = 65226 AND payload_hex IS NOT NULL
), reports AS (
    SELECT *, row_number() OVER sender AS number, lead(ats) OVER sender AS next_ats
    FROM (SELECT DISTINCT file_name, net, sa, ats FROM payloads)
    WINDOW sender AS (PARTITION BY file_name, net, sa ORDER BY ats)
), listed AS (
    SELECT file_name, net, sa, ats, bytes[place] + 256 * bytes[place + 1] + 65536 * (bytes[place + 2] // 32) AS spn,
           bytes[place + 2] % 32 AS fmi, max(nullif(bytes[place + 3] % 128, 127)) AS occurrences
    FROM (SELECT *, unnest(generate_series(3, len(bytes) - 3, 4)) AS place FROM payloads)
    GROUP BY ALL
), runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY file_name, net, sa, spn, fmi ORDER BY ats) AS run
    FROM listed JOIN reports USING (file_name, net, sa, ats)
    WHERE spn NOT IN (0, 524287)
)
SELECT file_name, net, sa, spn, fmi, min(ats) AS active_ats, max(ats) AS last_seen_ats,
       last(next_ats ORDER BY ats) AS cleared_ats, count(*) AS reports, max(occurrences) AS occurrences
FROM runs
GROUP BY file_name, net, sa, spn, fmi, run
