SELECT file_name, try(rts + offset_us) AS ats, f.* EXCLUDE (file_name, rts)
FROM {{parse_asc_frames}} f JOIN {{file_clock_offsets}} USING (file_name)
