-- uses: calendar_motion, calendar_wrist
-- Hours per day covered by phone, watch or both.
WITH samples AS (
    SELECT study, subject, day, hour(local_ts) AS clock_hour, true AS is_phone
    FROM calendar_motion
    WHERE stream = 'accelerometer'
    UNION SELECT study, subject, day, hour(local_ts), false FROM calendar_wrist
), covered AS (
    SELECT study, subject, day, clock_hour, bool_or(is_phone) AS phone, bool_or(NOT is_phone) AS wrist
    FROM samples
    GROUP BY ALL
)
SELECT study, subject, day,
    count(*) FILTER (phone AND wrist)::INTEGER AS hours_both,
    count(*) FILTER (NOT wrist)::INTEGER AS hours_phone_only,
    count(*) FILTER (NOT phone)::INTEGER AS hours_wrist_only
FROM covered
GROUP BY ALL
