-- The raw data files of the archive, with the parts of their paths.
SELECT * EXCLUDE (parts),
    parts[1] AS zone, parts[2] AS study, parts[3] AS subject, parts[4] AS data_type,
    CASE WHEN parts[4] = 'phone' AND len(parts) >= 8 THEN parts[6] END AS device_id,
    CASE WHEN parts[4] = 'phone' AND len(parts) >= 8 THEN parts[7] END AS stream,
    parts[6:len(parts) - 1] AS folders,
    parts[-1] AS file_name
FROM (SELECT *, string_split(path, '/') AS parts FROM archive_files)
WHERE len(parts) >= 6 AND parts[5] = 'raw'
    AND len([part FOR part IN parts IF part = '' OR starts_with(part, '.')]) = 0
