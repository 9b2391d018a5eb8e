-- uses: calendar_events
-- Events per day for every label of their stream.
WITH stream_labels AS (
    SELECT stream, event AS label
    FROM calendar_events
    WHERE stream IN ('proximity', 'reachability', 'ios_log') AND event <> ''
    UNION SELECT 'proximity', unnest(['NearUser', 'NotNearUser'])
    UNION SELECT 'reachability', unnest(['cellular', 'unreachable', 'wifi'])
), observed AS (
    SELECT study, subject, stream, day, weekday, UTC_offset, label, count(*) FILTER (event = label) AS n
    FROM calendar_events
    JOIN stream_labels USING (stream)
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, stream, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject, stream
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, stream, day)
