SELECT file_name, net, ats // 1000000 - (ats % 1000000 < 0)::INTEGER AS epoch_second, count(*) AS frame_rows,
       sum(list_count([b1, b2, b3, b4, b5, b6, b7, b8]))::BIGINT AS payload_bytes,
       100 * (67 * frame_rows + 8 * payload_bytes) / 250000 AS load_percent
FROM (SELECT DISTINCT * FROM can_frames WHERE ats IS NOT NULL)
GROUP BY 1, 2, 3
