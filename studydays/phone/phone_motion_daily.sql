-- uses: calendar_motion
-- Motion samples per stream and day.
WITH observed AS (
    SELECT study, subject, stream, day, weekday, UTC_offset, count(*) AS data_points
    FROM calendar_motion
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, stream, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject, stream
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, stream, day)
