WITH counted AS (
    SELECT path, file_name, mac, n.log_ts, count(machine_vin) AS matches, count(DISTINCT machine_vin) AS machines
    FROM {{logger_and_start_from_name}} n LEFT JOIN {{name_assignments}} USING (file_name)
    WHERE ends_with(file_name, '.asc')
    GROUP BY ALL
)
SELECT path, file_name, matches, machines,
       CASE WHEN matches = 1 THEN 'ok'
            WHEN machines > 1 THEN 'ambiguous'
            WHEN matches > 1 THEN 'repeated'
            WHEN mac = '' THEN 'no_logger'
            WHEN log_ts = 0 THEN 'no_start'
            WHEN mac NOT IN (SELECT mac_address FROM logger_assignments) THEN 'unknown_logger'
            ELSE 'unassigned' END AS status
FROM counted
