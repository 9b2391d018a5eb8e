-- uses: calendar_wrist
-- Per-second wrist counts, rolled up per day.
WITH observed AS (
    SELECT study, subject, day, weekday, UTC_offset,
        sum(n)::BIGINT AS data_points, count(*) AS seconds_with_data, max(n) AS peak_per_second
    FROM (SELECT study, subject, day, weekday, timeofday, UTC_offset, count(*) AS n FROM calendar_wrist GROUP BY ALL)
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, day)
