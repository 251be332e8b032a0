WITH frames AS (SELECT * FROM can_frames), spelled AS (
    SELECT *, array_to_string([if(byte BETWEEN 0 AND 255, reverse(lpad(bin(byte), 8, '0')), '????????')
                               FOR byte IN [b1, b2, b3, b4, b5, b6, b7, b8]], '') AS lowest_first,
           CASE WHEN size_bits BETWEEN 1 AND 63 AND start_bit >= 0 AND start_bit::BIGINT + size_bits <= 64
                THEN reverse(substr(lowest_first, start_bit + 1, size_bits)) END AS bits
    FROM {{defined_frames}}
)
SELECT file_name, ats, common_signal_name,
       (try_cast('0b' || bits AS BIGINT) - if(is_signed AND bits[1] = '1', 1::HUGEINT << size_bits, 0))::BIGINT AS raw_value,
       raw_value * scale_factor + scale_offset AS value
FROM spelled
