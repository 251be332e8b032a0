-- Builds on a relation named frames.
SELECT file_name, count(*) AS frame_rows, min(ats) AS first_ats, max(ats) AS last_ats,
       sum(list_sum([0, b1, b2, b3, b4, b5, b6, b7, b8]))::BIGINT AS byte_sum
FROM frames
GROUP BY file_name
