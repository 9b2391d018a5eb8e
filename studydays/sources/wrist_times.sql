-- Every valid time text of the wrist table, as a UTC timestamp and on the New York calendar.
WITH parsed AS (
    SELECT DISTINCT local_time, try_cast(local_time[:19] || '.' || local_time[21:] AS TIMESTAMP) AS wall
    FROM wrist_samples
    WHERE regexp_full_match(local_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d:\d{1,6}')
        AND local_time >= '0001'
), placed AS (
    -- DuckDB takes a wall time that occurs twice for the later instant.
    SELECT local_time, timezone('America/New_York', wall) AS later,
        timezone('America/New_York', later - INTERVAL 1 HOUR) = wall AS repeated,
        timezone('UTC', later) - INTERVAL (repeated::INTEGER) HOUR AS ts,
        timezone('America/New_York', later) AS local_ts
    FROM parsed
    WHERE wall IS NOT NULL
)
SELECT local_time, ts, local_ts, local_ts::DATE AS local_date,
    isodow(local_ts)::INTEGER AS weekday,
    strftime(local_ts, '%H:%M:%S') AS timeofday,
    printf('%+05d', hour(local_ts - ts) * 100 + minute(local_ts - ts)) AS UTC_offset,
    repeated
FROM placed
