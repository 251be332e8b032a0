-- Builds on a relation named frames.
WITH located AS (
    SELECT *, ([b1, b2, b3, b4, b5, b6, b7, b8]::BIGINT[])[start_bit // 8 + 1:] AS b FROM {{defined_frames}}
)
SELECT file_name, ats, common_signal_name, downsample_mode,
       CASE WHEN start_bit IS NULL OR size_bits IS NULL OR start_bit < 0 OR size_bits < 0 THEN NULL
            WHEN size_bits = 8 THEN b[1]
            WHEN size_bits = 16 THEN b[1] + 256 * b[2]
            WHEN size_bits = 24 THEN b[1] + 256 * b[2] + 65536 * b[3]
            WHEN size_bits = 32 THEN b[1] + 256 * b[2] + 65536 * b[3] + 16777216 * b[4]
            WHEN size_bits = 0 THEN if(start_bit % 8 = 0, b[1] & 255, NULL)
            ELSE ((b[1] & 255) >> (start_bit % 8)) % (1 << least(size_bits, 8)) END AS raw_value,
       raw_value * scale_factor + scale_offset AS value,
       native_bus, alias, sa,
       CASE WHEN length(pgn) >= 4 AND pgn[-4] <> 'F' THEN '0x' || right(pgn, 2) END AS da,
       software_version, software_program, pgn
FROM located
