-- uses: data_files
-- The catalogue of raw data files.
SELECT path, zone, study, subject, data_type, device_id, stream,
    coalesce(array_to_string(folders, '/'), '') AS rel_dir, file_name, size_bytes
FROM data_files
