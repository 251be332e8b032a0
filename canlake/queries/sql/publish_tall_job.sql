-- All columns but ingest_ts, which is the time of the run.
SELECT * FROM {{samples_as_metrics}} WHERE file_name NOT IN (SELECT file_name FROM published_metrics)
