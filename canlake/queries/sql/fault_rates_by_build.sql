WITH recordings AS (
    SELECT DISTINCT file_name, machine_vin, machine_model, machine_build_version, seconds
    FROM (SELECT file_name, count(DISTINCT floor(ats / 1e6)) AS seconds FROM diagnostic_frames GROUP BY ALL)
    JOIN {{name_assignments}} USING (file_name)
    WHERE seconds > 0
), in_builds AS (
    SELECT *, count(DISTINCT machine_vin) OVER build AS machines, (sum(seconds) OVER build)::BIGINT AS logged_seconds
    FROM recordings
    WINDOW build AS (PARTITION BY machine_model, machine_build_version)
), per_file AS (
    SELECT file_name, sa, spn, fmi, max(on_net) AS in_file
    FROM (SELECT file_name, net, sa, spn, fmi, count(*) AS on_net FROM {{active_fault_codes}} GROUP BY ALL)
    GROUP BY ALL
)
SELECT machine_model, machine_build_version, sa, spn, fmi, sum(in_file)::BIGINT AS episodes,
       count(DISTINCT machine_vin) AS affected_machines, machines, logged_seconds,
       3600 * sum(in_file) / logged_seconds AS episodes_per_hour
FROM in_builds JOIN per_file USING (file_name)
GROUP BY machine_model, machine_build_version, sa, spn, fmi, machines, logged_seconds
