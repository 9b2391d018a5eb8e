-- uses: phone_times
-- Radio scans per hour, late ones apart.
WITH scans AS (
    SELECT *, timezone('UTC', received_at) > ts + INTERVAL 48 HOUR AS late
    FROM phone_scans
    JOIN phone_times USING (utc_time)
)
SELECT study, subject, stream, date_trunc('hour', ts) AS hour_start,
    count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
    count(DISTINCT nullif(hashed_mac, '')) FILTER (NOT late) AS radios, max(rssi) FILTER (NOT late) AS rssi_max
FROM scans
GROUP BY ALL
