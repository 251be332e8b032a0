-- The rows of infer_bus_alias without the prediction.
SELECT file_name, net, if(count(DISTINCT bus_alias) = 1, min(bus_alias), NULL) AS listed_alias,
       listed_alias IS NOT NULL AND min(log_ts) % 5 = 0 AS held_out
FROM (SELECT DISTINCT file_name, net FROM can_frames)
LEFT JOIN {{name_assignments}} a USING (file_name)
LEFT JOIN bus_aliases b
  ON b.machine_vin = a.machine_vin AND b.machine_build_version = a.machine_build_version
 AND b.bus_number = try_cast(net AS INTEGER)
 AND try_cast(regexp_extract(b.start_ts, '^[+-]?\d+$') AS BIGINT) <= log_ts AND log_ts < b.end_ts
GROUP BY file_name, net
