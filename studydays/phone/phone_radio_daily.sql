-- uses: calendar_scans, phone_radio_seconds
-- Per-second distinct counts of radio scans, summed per day.
WITH whole_days AS (
    SELECT study, subject, stream, day, UTC_offset, count(DISTINCT coalesce(hashed_mac, '')) AS day_unique_hashed_MAC
    FROM calendar_scans
    GROUP BY ALL
), observed AS (
    SELECT study, subject, stream, day, weekday, UTC_offset,
        sum(num_of_unique_hashed_MAC)::BIGINT AS num_of_unique_hashed_MAC,
        sum(num_of_unique_RSSI)::BIGINT AS num_of_unique_RSSI,
        sum(num_of_unique_frequency)::BIGINT AS num_of_unique_frequency,
        day_unique_hashed_MAC
    FROM phone_radio_seconds
    JOIN whole_days USING (study, subject, stream, day, UTC_offset)
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, stream, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject, stream
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, stream, day)
