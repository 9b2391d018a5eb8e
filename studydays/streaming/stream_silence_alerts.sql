-- Silences of over 72 hours between uploads, or since the last one.
WITH arrivals AS (
    SELECT DISTINCT study, subject, timezone('UTC', received_at) AS ts FROM phone_events
)
SELECT study, subject, ts AS silent_since, ts + INTERVAL 72 HOUR AS alert_at,
    lead(ts) OVER (PARTITION BY study, subject ORDER BY ts) AS resumed_at,
    if(resumed_at IS NULL, 'open', 'closed') AS status
FROM arrivals
QUALIFY coalesce(resumed_at, max(ts) OVER ()) > alert_at
