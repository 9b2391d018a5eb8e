-- uses: data_files, consented
-- Consented subjects' task, eye-tracking, physiology and interview files on the study calendar.
WITH named AS (
    SELECT *, file_name[-4:] AS ending, string_split(file_name[:-5], '_') AS token,
        string_split(folders[1], '_') AS folder_token, string_split(file_name, '.') AS piece
    FROM data_files
), recognised AS (
    SELECT study, subject, data_type, token[5] AS category, NULL AS task, token[3] AS session,
        token[2] AS short_date, NULL AS long_date
    FROM named
    WHERE data_type = 'mri_behav' AND ending = '.mat' AND len(token) = 5
    UNION ALL
    SELECT study, subject, data_type, if(len(token) = 3, 'mov', 'edf'), coalesce('edf' || token[5], 'movEYE'),
        token[3], token[2], NULL
    FROM named
    WHERE data_type = 'mri_eye' AND folders[1] = 'eyeTracking'
        AND (ending = '.mov' AND len(token) IN (3, 6) OR ending = '.edf' AND len(token) = 6)
    UNION ALL
    SELECT study, subject, data_type, 'acq', NULL, token[3], token[2], NULL
    FROM named
    WHERE data_type = 'physio' AND ending = '.acq' AND len(token) >= 3
    UNION ALL
    SELECT study, subject, data_type, lower(piece[-2]), NULL, NULL,
        CASE WHEN folder_token[1] = subject THEN folder_token[2]
            WHEN folder_token[-1] LIKE 'MS%' THEN folder_token[1] END AS short_date,
        CASE WHEN short_date IS NULL AND ends_with(folders[1], '_clinical_session') THEN folder_token[2] END
    FROM named
    WHERE data_type = 'onsite_interview' AND len(folders) = 1 AND len(folder_token) >= 2 AND folders[1] <> subject
        AND len(piece) >= 3 AND piece[-1] = 'lock' AND piece[-2] <> ''
), dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(short_date, '\d{6}') THEN try_strptime(short_date, '%y%m%d')
            WHEN regexp_full_match(long_date, '[A-Za-z]{3}\d{5,6}') AND long_date[-4:] <> '0000'
                THEN try_strptime(long_date[:-5] || ' ' || long_date[-4:], '%b%d %Y') END AS local_ts,
        timezone('UTC', timezone('America/New_York', local_ts)) AS ts
    FROM recognised
)
SELECT study, subject, data_type, category, task, session,
    (local_ts::DATE - consent_date + 1)::INTEGER AS day,
    isodow(local_ts)::INTEGER AS weekday,
    printf('%+05d', hour(local_ts - ts) * 100 + minute(local_ts - ts)) AS UTC_offset
FROM dated
JOIN consented USING (study, subject)
WHERE local_ts IS NOT NULL
