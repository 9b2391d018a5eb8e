-- uses: session_files
-- Behavioural files per task and day.
WITH observed AS (
    SELECT study, subject, category, day, weekday, UTC_offset,
        string_agg(DISTINCT session, ';' ORDER BY session) AS session_id, count(*) AS nSeries
    FROM session_files
    WHERE data_type = 'mri_behav'
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, category, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject, category
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, category, day)
