-- uses: session_files
-- Eye-tracking files per category, day and task.
WITH sessions AS (
    SELECT study, subject, data_type, category, day,
        string_agg(DISTINCT session, ';' ORDER BY session) AS session_id
    FROM session_files
    WHERE data_type = 'mri_eye'
    GROUP BY ALL
), observed AS (
    SELECT study, subject, category, day, weekday, UTC_offset, session_id, task, count(*) AS n_files
    FROM session_files
    JOIN sessions USING (study, subject, data_type, category, day)
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, category, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject, category
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, category, day)
