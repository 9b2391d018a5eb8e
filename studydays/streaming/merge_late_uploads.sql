-- uses: calendar_scans
-- The daily radio summary after all three loads.
WITH loaded AS (
    SELECT *,
        CASE WHEN received_at < TIMESTAMPTZ '2024-03-15 00:00:00+00' THEN 1
            WHEN received_at < TIMESTAMPTZ '2024-11-01 00:00:00+00' THEN 2 ELSE 3 END AS load_no
    FROM calendar_scans
)
SELECT study, subject, stream, day, weekday, UTC_offset, count(*) AS sightings,
    count(DISTINCT nullif(hashed_mac, '')) AS radios, avg(rssi) AS rssi_mean,
    min(load_no) AS first_load, max(load_no) AS last_load
FROM loaded
GROUP BY ALL
