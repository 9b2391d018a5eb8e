-- Every valid time text of the phone tables, as a UTC timestamp and on the New York calendar.
WITH texts AS (
    SELECT utc_time FROM phone_motion
    UNION SELECT utc_time FROM phone_events
    UNION SELECT utc_time FROM phone_scans
    UNION SELECT utc_time FROM phone_calls
    UNION SELECT utc_time FROM phone_texts
), parsed AS (
    SELECT utc_time, try_cast(utc_time AS TIMESTAMP) AS ts, timezone('UTC', ts) AS instant,
        timezone('America/New_York', instant) AS local_ts
    FROM texts
    WHERE regexp_full_match(utc_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND utc_time >= '0001'
)
SELECT utc_time, ts, local_ts, local_ts::DATE AS local_date,
    isodow(local_ts)::INTEGER AS weekday,
    strftime(local_ts, '%H:%M:%S') AS timeofday,
    printf('%+05d', hour(local_ts - ts) * 100 + minute(local_ts - ts)) AS UTC_offset,
    local_ts IN (
        timezone('America/New_York', instant - INTERVAL 1 HOUR),
        timezone('America/New_York', instant + INTERVAL 1 HOUR)
    ) AS repeated
FROM parsed
WHERE ts IS NOT NULL
