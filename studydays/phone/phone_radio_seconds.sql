-- uses: calendar_scans
-- Distinct radios, signal strengths and frequencies per second.
SELECT study, subject, stream, day, weekday, timeofday, UTC_offset,
    count(DISTINCT coalesce(hashed_mac, '')) AS num_of_unique_hashed_MAC,
    count(DISTINCT [rssi]) AS num_of_unique_RSSI,
    CASE WHEN stream = 'wifi' THEN count(DISTINCT [frequency]) END AS num_of_unique_frequency
FROM calendar_scans
GROUP BY study, subject, stream, day, weekday, timeofday, UTC_offset
