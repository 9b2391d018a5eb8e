-- uses: phone_times
-- Long accelerometer gaps with the last battery level before them.
WITH gaps AS (
    SELECT study, subject, ts AS gap_start, lead(ts) OVER (PARTITION BY study, subject ORDER BY ts) AS gap_end
    FROM phone_motion
    JOIN phone_times USING (utc_time)
    WHERE stream = 'accelerometer'
    QUALIFY gap_end > gap_start + INTERVAL 24 HOUR
), readings AS (
    SELECT study, subject, ts, battery
    FROM phone_events
    JOIN phone_times USING (utc_time)
    WHERE stream = 'ios_log' AND isfinite(battery) AND battery BETWEEN 0 AND 1
)
SELECT g.*, battery, ts AS battery_at,
    CASE WHEN battery <= 0.1 THEN 'low_battery' WHEN battery IS NULL THEN 'unknown' ELSE 'other' END AS cause
FROM gaps g
LEFT JOIN readings r ON r.study = g.study AND r.subject = g.subject
    AND ts BETWEEN gap_start - INTERVAL 12 HOUR AND gap_start
QUALIFY row_number() OVER (PARTITION BY g.study, g.subject, gap_start ORDER BY ts DESC, battery) = 1
