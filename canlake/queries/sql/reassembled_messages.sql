-- Builds on a relation named traffic.
WITH frames AS (
    SELECT *, printf('%02X%02X%02X%02X%02X%02X%02X', b2, b3, b4, b5, b6, b7, b8) AS data
    FROM traffic
    WHERE ats IS NOT NULL AND len([byte FOR byte IN [b1, b2, b3, b4, b5, b6, b7, b8] IF byte BETWEEN 0 AND 255]) = 8
), announcements AS (
    SELECT file_name, net, sa, ats,
           b6 + 256 * b7 + 65536 * b8 AS target_pgn, b2 + 256 * b3 AS size_bytes, b4 AS packets_expected
    FROM frames
    WHERE pgn = '0xECFF' AND b1 = 32
    QUALIFY row_number() OVER (PARTITION BY file_name, net, sa, ats ORDER BY data) = 1
), packets AS (
    SELECT a.file_name, a.net, a.sa, a.ats, b1 AS number, first(data ORDER BY p.ats, data) AS data
    FROM (SELECT * FROM frames WHERE pgn = '0xEBFF') p
    ASOF JOIN announcements a ON a.file_name = p.file_name AND a.net = p.net AND a.sa = p.sa AND p.ats >= a.ats
    WHERE b1 BETWEEN 1 AND packets_expected
    GROUP BY ALL
)
SELECT a.*, count(number)::INTEGER AS packets_found,
       CASE WHEN count(number) = packets_expected AND size_bytes BETWEEN 1 AND 7 * packets_expected
            THEN left(string_agg(data, '' ORDER BY number), 2 * size_bytes) END AS payload_hex
FROM announcements a LEFT JOIN packets USING (file_name, net, sa, ats)
GROUP BY 1, 2, 3, 4, 5, 6, 7
