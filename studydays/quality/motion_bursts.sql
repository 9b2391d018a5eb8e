-- uses: phone_times
-- Recording bursts, split at pauses of over five seconds.
WITH instants AS (
    SELECT study, subject, device_id, stream, ts, count(*) AS copies,
        ts > lag(ts) OVER (PARTITION BY study, subject, device_id, stream ORDER BY ts) + INTERVAL 5 SECOND AS begins
    FROM phone_motion
    JOIN phone_times USING (utc_time)
    GROUP BY study, subject, device_id, stream, ts
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY study, subject, device_id, stream ORDER BY ts) AS burst
    FROM instants
)
SELECT study, subject, device_id, stream, min(ts) AS burst_start, max(ts) AS burst_end,
    count(*) AS n_instants, sum(copies)::BIGINT AS n_rows,
    (count(*) - 1) / (nullif(epoch_us(max(ts)) - epoch_us(min(ts)), 0) / 1e6) AS rate_hz
FROM numbered
GROUP BY study, subject, device_id, stream, burst
