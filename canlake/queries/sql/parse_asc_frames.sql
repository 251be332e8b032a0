SELECT * EXCLUDE (path) FROM {{frames_by_path}}
