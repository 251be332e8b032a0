SELECT f.*, software_program
FROM can_frames f JOIN {{unprocessed_files}} USING (file_name) JOIN {{name_assignments}} USING (file_name)
WHERE next_stage = 'parsed'
