SELECT *, coalesce(nullif(regexp_extract(path, '([\p{L}\p{N}_.-]+)/*$', 1), ''), 'none') AS file_name
FROM file_listing
