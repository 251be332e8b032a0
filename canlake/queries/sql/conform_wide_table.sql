-- Choosing the columns afterwards gives the same table as pivoting on them.
SELECT * FROM {{downsample_wide_job}}
