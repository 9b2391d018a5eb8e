-- uses: motion_seconds, stream_categories
-- The rows of the per-second motion reports.
SELECT * EXCLUDE (category),
    replace(format('{}-{}-phone_{}_summary_seconds-day{}to{}.csv', study, subject, category,
        min(day) OVER series, max(day) OVER series), '/', '%2F') AS file_name
FROM motion_seconds
JOIN stream_categories USING (stream)
WINDOW series AS (PARTITION BY study, subject, stream)
