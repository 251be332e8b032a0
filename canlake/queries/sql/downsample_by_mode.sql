WITH bucketed AS (
    SELECT *, try_cast(ats // 500000 * 0.5 AS DECIMAL(12, 1)) AS bucket
    FROM signal_values
    QUALIFY bucket > min(bucket) OVER (PARTITION BY file_name)
)
SELECT * RENAME (bucket AS "sample") FROM {{reduced_buckets}}
