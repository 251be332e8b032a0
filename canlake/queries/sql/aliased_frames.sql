-- Builds on a relation named frames.
SELECT ats, try_cast(net AS INTEGER) AS native_bus,
       coalesce(bus_alias, CASE WHEN native_bus = 0 THEN ''
                                WHEN native_bus BETWEEN 1 AND 104
                                THEN repeat(chr(65 + (native_bus - 1) % 26), (native_bus - 1) // 26 + 1) END) AS alias,
       prty, pgn, cmd1, cmd2, cmd3, sa, dir, dlc, b1, b2, b3, b4, b5, b6, b7, b8, file_name, software_program, log_ts
FROM frames
JOIN {{name_assignments}} a USING (file_name)
LEFT JOIN bus_aliases b
  ON b.machine_vin = a.machine_vin AND b.machine_build_version = a.machine_build_version
 AND b.bus_number = try_cast(net AS INTEGER)
 AND try_cast(regexp_extract(b.start_ts, '^[+-]?\d+$') AS BIGINT) <= log_ts AND log_ts < b.end_ts
