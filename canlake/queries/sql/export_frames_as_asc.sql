WITH exportable AS (
    SELECT *, ats - min(ats) OVER (PARTITION BY file_name) AS rts
    FROM (SELECT *, [b1, b2, b3, b4, b5, b6, b7, b8] AS slots, [b FOR b IN slots IF b IS NOT NULL] AS bytes FROM can_frames)
    WHERE ats IS NOT NULL AND net SIMILAR TO '[0-9]+' AND prty SIMILAR TO '[0-7]' AND dlc SIMILAR TO '[0-9]'
      AND dir IN ('R', 'T') AND pgn SIMILAR TO '0x[123]?[0-9A-Fa-f]{4}' AND sa SIMILAR TO '0x[0-9A-Fa-f]{2}'
      AND len([b FOR b IN slots[1:len(bytes)] IF b BETWEEN 0 AND 255]) = len(bytes)
), lines AS (
    SELECT file_name, ats,
           printf('%d.%06d %s %08Xx %sx d %s', rts // 1000000, rts % 1000000, net,
                  prty::BIGINT * 67108864 + pgn::BIGINT * 256 + sa::BIGINT, dir, dlc)
               || array_to_string([''] || [printf('%02X', b) FOR b IN bytes], ' ') AS value
    FROM exportable
)
SELECT file_name, 4 + row_number() OVER (PARTITION BY file_name ORDER BY ats, value) AS line_no, value FROM lines
