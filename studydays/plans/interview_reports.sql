-- uses: session_files
-- Interview recordings per media type and day.
WITH observed AS (
    SELECT study, subject, category, day, weekday, UTC_offset, count(*) AS nFiles
    FROM session_files
    WHERE data_type = 'onsite_interview'
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, category, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject, category
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, category, day)
