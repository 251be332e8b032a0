SELECT e.file_name, net, sa, spn, fmi, active_ats, common_signal_name, arg_max(value, ats) AS onset_value,
       min(active_ats - ats) AS age_us, min(value) AS min_value, max(value) AS max_value
FROM {{active_fault_codes}} e
LEFT JOIN {{signal_points}} p ON p.file_name = e.file_name AND ats > active_ats - 5000000 AND ats <= active_ats
GROUP BY ALL
