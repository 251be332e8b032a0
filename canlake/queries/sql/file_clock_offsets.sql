SELECT file_name, tick_rts, clock_ts, clock_source, offset_us
FROM {{clock_readings}}
WHERE b1 % 4 = 0
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY tick_rts, bytes) = 1
