-- uses: device_rows
-- Streams that stopped over a week before the subject's others.
WITH dates AS (
    SELECT study, subject, stream, local_date, max(ts) AS ts
    FROM device_rows
    WHERE source IN ('phone_motion', 'phone_events', 'phone_scans')
    GROUP BY ALL
), streams AS (
    SELECT study, subject, stream, max(local_date) AS last_date, max(ts) AS last_seen,
        max(max(ts)) OVER (PARTITION BY study, subject) AS subject_last_seen
    FROM dates
    GROUP BY study, subject, stream
)
SELECT study, subject, stream, last_seen, subject_last_seen,
    (epoch_us(subject_last_seen) - epoch_us(last_seen)) // 3600000000 AS silent_hours,
    (
        SELECT count(DISTINCT local_date) FROM dates d
        WHERE d.study = s.study AND d.subject = s.subject AND d.local_date > s.last_date
    ) AS active_dates_since
FROM streams s
WHERE subject_last_seen > last_seen + INTERVAL 168 HOUR
