-- Builds on a relation named samples.
WITH bucketed AS (
    SELECT *, try_cast(ats // 1000000 AS DECIMAL(12, 1)) AS bucket
    FROM samples
    QUALIFY bucket > min(bucket) OVER (PARTITION BY file_name)
)
SELECT bucket AS time_stamp, file_name, common_signal_name, sum(value) AS value
FROM {{reduced_buckets}}
GROUP BY ALL
