-- uses: calendar_events
-- App log lines per day.
WITH observed AS (
    SELECT study, subject, day, weekday, UTC_offset, count(*) AS events
    FROM calendar_events
    WHERE stream = 'app_log'
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, day)
