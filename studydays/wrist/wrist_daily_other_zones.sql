-- uses: wrist_times, consented
-- Wrist samples per day in three other time zones.
WITH seen AS (
    SELECT study, subject, consent_date, ts, timezone('UTC', ts) AS instant,
        unnest(['UTC', 'America/Los_Angeles', 'Asia/Kolkata']) AS output_tz
    FROM wrist_samples
    JOIN wrist_times USING (local_time)
    JOIN consented USING (study, subject)
), shown AS (
    SELECT *, timezone(output_tz, instant) AS wall, wall - ts AS ahead FROM seen
)
SELECT study, subject, output_tz, (wall::DATE - consent_date + 1)::INTEGER AS day,
    isodow(wall)::INTEGER AS weekday,
    printf('%+05d', hour(ahead) * 100 + minute(ahead)) AS UTC_offset,
    count(*) AS data_points
FROM shown
WHERE wall NOT IN (timezone(output_tz, instant - INTERVAL 1 HOUR), timezone(output_tz, instant + INTERVAL 1 HOUR))
GROUP BY ALL
