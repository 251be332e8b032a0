WITH samples AS (SELECT * FROM signal_values)
PIVOT {{wide_cells}}
ON common_signal_name IN (
    'engine_speed', 'engine_load', 'fuel_rate', 'ground_speed', 'coolant_temp', 'hydraulic_pressure', 'torque_mode',
    'gear', 'pto_state', 'latitude', 'longitude', 'fuel_level', 'gps_time', 'crop_moisture', 'header_height')
USING sum(value)
GROUP BY time_stamp, file_name
