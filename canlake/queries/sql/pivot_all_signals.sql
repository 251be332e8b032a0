WITH samples AS (SELECT * FROM signal_values), cells AS {{wide_cells}}
SELECT common_signal_name, count(value) AS filled_cells, min(value) AS min_value, max(value) AS max_value,
       (SELECT count(DISTINCT (time_stamp, file_name)) FROM cells) AS table_rows
FROM cells
WHERE common_signal_name IS NOT NULL
GROUP BY common_signal_name
