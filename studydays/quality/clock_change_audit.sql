-- uses: phone_times, consented
-- Motion samples on the dates of clock changes.
SELECT study, subject, stream, local_date, UTC_offset, (local_date - consent_date + 1)::INTEGER AS day,
    ((
        epoch(timezone('America/New_York', (local_date + 1)::TIMESTAMP))
        - epoch(timezone('America/New_York', local_date::TIMESTAMP))
    ) / 3600)::INTEGER AS day_hours,
    count(*) AS data_points, count(*) FILTER (repeated) AS repeated_hour_points
FROM phone_motion
JOIN phone_times USING (utc_time)
JOIN consented USING (study, subject)
WHERE day_hours <> 24
GROUP BY ALL
