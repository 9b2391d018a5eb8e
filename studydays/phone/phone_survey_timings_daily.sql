-- uses: calendar_events
-- Surveys shown and submitted per day.
WITH labelled AS (
    SELECT *,
        CASE WHEN event <> '' THEN event
            WHEN question_id = 'Survey first rendered and displayed to user' THEN 'notified'
            WHEN question_id = 'User hit submit' THEN 'submitted' END AS label
    FROM calendar_events
    WHERE stream = 'survey_timings'
), observed AS (
    SELECT study, subject, day, weekday, UTC_offset,
        count(*) FILTER (label = 'notified') AS notified,
        count(*) FILTER (label = 'submitted') AS submitted,
        count(*) FILTER (label NOT IN ('notified', 'submitted')) AS other_events
    FROM labelled
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, day)
