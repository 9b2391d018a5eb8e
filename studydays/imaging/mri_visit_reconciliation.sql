-- uses: protocol_series, session_files
-- What each scan day left behind.
WITH items AS (
    SELECT study, subject, day, timeofday, 'mri' AS data_type FROM protocol_series
    UNION ALL
    SELECT study, subject, day, NULL, data_type FROM session_files WHERE data_type <> 'onsite_interview'
)
SELECT study, subject, day, min(timeofday) AS timeofday,
    count(*) FILTER (data_type = 'mri') AS mri_series,
    count(*) FILTER (data_type = 'mri_behav') AS behav_files,
    count(*) FILTER (data_type = 'mri_eye') AS eye_files,
    count(*) FILTER (data_type = 'physio') AS physio_files,
    count(DISTINCT data_type) = 4 AS complete
FROM items
GROUP BY ALL
