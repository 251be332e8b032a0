-- Builds on a relation named frames.
SELECT * EXCLUDE (software_program, pgn) FROM {{samples_with_origin}}
