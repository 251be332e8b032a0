SELECT n.file_name, n.log_ts, a.* EXCLUDE (start_ts, end_ts)
FROM {{name_parts}} n
JOIN logger_assignments a
  ON a.mac_address = n.mac
 AND floor(epoch(a.start_ts)) <= n.log_ts
 AND (a.end_ts IS NULL OR n.log_ts < floor(epoch(a.end_ts)))
