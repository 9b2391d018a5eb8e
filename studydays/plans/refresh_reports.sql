-- uses: calendar_motion, stream_categories
-- The reports left by an early run of all streams and a later one of the accelerometer.
SELECT study, subject, stream,
    replace(format('{}-{}-phone_{}_summary_daily-day{}to{}.csv', study, subject, category,
        least(min(day), 1), max(day)), '/', '%2F') AS file_name,
    if(stream = 'accelerometer', 2, 1) AS written_by,
    count(DISTINCT (day, UTC_offset)) + greatest(max(day), 0) - count(DISTINCT day) FILTER (day >= 1) AS n_rows,
    count(*) AS data_points
FROM calendar_motion
JOIN stream_categories USING (stream)
WHERE stream = 'accelerometer' OR received_at < TIMESTAMPTZ '2024-03-15 00:00:00+00'
GROUP BY study, subject, stream, category
