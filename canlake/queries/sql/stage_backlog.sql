WITH entries AS {{named_entries}}, logs AS (
    SELECT project_name, data_year, max(size) AS size, min(modified_at) AS modified_at,
           file_name IN (SELECT file_name FROM entries WHERE stage = 'extracted') AS is_extracted,
           file_name IN (SELECT file_name FROM entries WHERE stage = 'parsed') AS is_parsed,
           file_name IN (SELECT file_name FROM published_metrics) AS is_published
    FROM entries
    WHERE stage = 'raw' AND ends_with(file_name, '.asc')
    GROUP BY project_name, data_year, file_name
)
SELECT project_name, data_year, count(*) AS raw_files,
       count(*) FILTER (is_extracted) AS extracted_files,
       count(*) FILTER (is_parsed) AS parsed_files,
       count(*) FILTER (is_published) AS published_files,
       coalesce(sum(size) FILTER (NOT is_extracted), 0)::BIGINT AS waiting_bytes,
       min(modified_at) FILTER (NOT is_extracted) AS oldest_waiting
FROM logs
GROUP BY ALL
