WITH resolved AS (
    SELECT file_name, CASE stage WHEN 'extracted' THEN 'extract' WHEN 'parsed' THEN 'parse' END AS failure_type
    FROM {{named_entries}}
    UNION SELECT file_name, 'publish' FROM published_metrics
)
SELECT file_name, failure_type, count(DISTINCT ingest_ts) AS attempts,
       min(ingest_ts) AS first_attempt, max(ingest_ts) AS last_attempt
FROM failed_files ANTI JOIN resolved USING (file_name, failure_type)
GROUP BY ALL
