-- uses: calendar_motion
-- Daily motion counts once every sample has arrived.
SELECT study, subject, stream, day, weekday, UTC_offset, count(*) AS data_points,
    timezone('UTC', max(received_at)) AS last_received_at
FROM calendar_motion
GROUP BY ALL
