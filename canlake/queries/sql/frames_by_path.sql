WITH matched AS (
    SELECT path, file_name, unnest(regexp_extract(
        value,
        '(\d+)\.(\d+)\s+(\d+)\s+(\w\w)(\w{4})(\w\w)x\s+([RT])x\s+\w\s+(\d)\s*([0-9a-fA-F\s]*)',
        ['whole', 'decimals', 'net', 'lead_digits', 'group_digits', 'source_digits', 'dir', 'dlc', 'payload']))
    FROM {{named_lines}}
    WHERE NOT regexp_matches(value, '^(date|base|internal|Begin)')
), typed AS (
    SELECT *, try_cast('0x' || lead_digits AS INTEGER) AS lead_byte,
           CASE WHEN list_bool_and([regexp_full_match(piece, '[0-9a-fA-F]+') FOR piece IN split(payload, ' ')])
                THEN [try_cast(try_cast('0x' || piece AS UBIGINT) AS INTEGER) FOR piece IN split(payload, ' ')]
           END AS b,
           [CASE WHEN byte <= 255 THEN printf('%02X', byte) END FOR byte IN b] AS pairs
    FROM matched
    WHERE regexp_full_match(lead_digits, '[0-9a-fA-F]{2}')
)
SELECT path, file_name,
       try_cast(whole || left(decimals || '000000', 6) AS BIGINT) AS rts,
       net, (lead_byte // 4)::VARCHAR AS prty,
       concat('0x', nullif(lead_byte % 4, 0), group_digits) AS pgn,
       coalesce('0x' || pairs[1], 'None') AS cmd1,
       coalesce('0x' || pairs[1] || pairs[2], 'None') AS cmd2,
       coalesce('0x' || pairs[1] || pairs[2] || pairs[3], 'None') AS cmd3,
       '0x' || source_digits AS sa, dir, dlc,
       b[1] AS b1, b[2] AS b2, b[3] AS b3, b[4] AS b4, b[5] AS b5, b[6] AS b6, b[7] AS b7, b[8] AS b8
FROM typed
