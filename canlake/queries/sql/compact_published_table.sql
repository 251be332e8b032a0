WITH kept AS (
    SELECT * EXCLUDE (ingest_ts), max(ingest_ts) AS latest, count(*) AS copies FROM published_metrics GROUP BY ALL
)
SELECT project_name, data_year, file_name,
       sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, min(latest) AS oldest_ingest_ts
FROM kept
GROUP BY ALL
