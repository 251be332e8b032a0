WITH used AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id,
           count(*) OVER (PARTITION BY software_program, wire_pgn, common_signal_name) AS definitions
    FROM signal_dictionary
    WHERE std_cmd_bytes IS NULL OR wire_cmd_bytes IS NOT NULL
)
SELECT software_program, wire_pgn, common_signal_name, a.definitions, count(*) AS conflicting_pairs
FROM used a JOIN used b USING (software_program, wire_pgn, common_signal_name)
WHERE a.id < b.id
  AND coalesce(greatest(a.start_ts, b.start_ts) < least(a.end_ts, b.end_ts), true)
  AND coalesce(a.bus_alias = b.bus_alias, true)
  AND (a.std_cmd_bytes IS NULL OR b.std_cmd_bytes IS NULL
       OR starts_with(a.wire_cmd_bytes, b.wire_cmd_bytes) OR starts_with(b.wire_cmd_bytes, a.wire_cmd_bytes))
GROUP BY ALL
