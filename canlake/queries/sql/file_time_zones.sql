WITH positions AS (
    SELECT file_name,
           first(value ORDER BY ats NULLS FIRST, value NULLS FIRST) FILTER (common_signal_name = 'latitude') AS latitude,
           first(value ORDER BY ats NULLS FIRST, value NULLS FIRST) FILTER (common_signal_name = 'longitude') AS longitude
    FROM signal_values
    WHERE common_signal_name IN ('latitude', 'longitude') AND raw_value <> 4294967295
    GROUP BY file_name
)
SELECT file_name, tz FROM {{zoned_positions}}
