SELECT project_name, 2024 AS data_year, machine_vin, machine_build_version, software_program, software_version,
       file_name, ats AS utc_epoch, timezone('UTC', make_timestamp(ats)) AS utc_ts,
       CASE WHEN tz IN (SELECT name FROM pg_timezone_names()) THEN timezone(tz, utc_ts) END AS local_ts,
       tz AS local_tz, mac_address AS logger_mac_address, machine_name, machine_model,
       common_signal_name AS metric_name, raw_value::DOUBLE AS metric_value_raw, value AS metric_value,
       sa AS source_address, da AS destination_address, native_bus AS bus_number, alias AS bus_alias
FROM signal_values
JOIN {{name_assignments}} USING (file_name)
LEFT JOIN {{file_time_zones}} USING (file_name)
WHERE ats IS NOT NULL
