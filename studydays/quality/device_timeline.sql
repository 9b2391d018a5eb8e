-- uses: phone_times
-- Each subject's phones in order.
WITH phones AS (
    SELECT study, subject, device_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS n_rows
    FROM phone_motion
    JOIN phone_times USING (utc_time)
    GROUP BY ALL
)
SELECT p.study, p.subject, p.device_id, (count(e.device_id) + 1)::INTEGER AS device_no,
    p.first_seen, p.last_seen, p.n_rows, max(e.last_seen) AS previous_last_seen,
    count(*) FILTER (e.last_seen >= p.first_seen) > 0 AS is_overlapping
FROM phones p
LEFT JOIN phones e ON e.study = p.study AND e.subject = p.subject
    AND (e.first_seen < p.first_seen OR e.first_seen = p.first_seen AND e.device_id < p.device_id)
GROUP BY ALL
