-- Builds on a relation named frames.
SELECT f.*, d.* EXCLUDE (software_program)
FROM {{aliased_frames}} f
JOIN signal_dictionary d ON d.wire_pgn = f.pgn AND d.software_program = f.software_program
WHERE (std_cmd_bytes IS NULL OR nullif(wire_cmd_bytes, 'None') IN (cmd1, cmd2, cmd3))
  AND (bus_alias IS NULL OR bus_alias = f.alias)
  AND coalesce(start_ts <= log_ts, true) AND coalesce(log_ts < end_ts, true)
