-- uses: phone_times
-- Each survey prompt with its submission.
WITH moments AS (
    SELECT DISTINCT study, subject, survey_id, ts,
        CASE WHEN event <> '' THEN event
            WHEN question_id = 'Survey first rendered and displayed to user' THEN 'notified'
            WHEN question_id = 'User hit submit' THEN 'submitted' END AS label
    FROM phone_events
    JOIN phone_times USING (utc_time)
    WHERE stream = 'survey_timings' AND survey_id <> ''
), prompts AS (
    SELECT *, lead(ts) OVER (PARTITION BY study, subject, survey_id ORDER BY ts) AS next_prompt
    FROM moments
    WHERE label = 'notified'
)
SELECT p.study, p.subject, p.survey_id, p.ts AS notified_at, min(s.ts) AS submitted_at,
    (epoch_us(min(s.ts)) - epoch_us(p.ts)) / 1e6 AS latency_sec
FROM prompts p
LEFT JOIN moments s ON s.study = p.study AND s.subject = p.subject AND s.survey_id = p.survey_id
    AND s.label = 'submitted' AND s.ts >= p.ts AND s.ts < coalesce(p.next_prompt, 'infinity')
GROUP BY p.study, p.subject, p.survey_id, p.ts
