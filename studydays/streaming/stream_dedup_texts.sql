-- uses: phone_times
-- The distinct text messages.
SELECT DISTINCT study, subject, device_id, ts, hashed_phone_number, sent_vs_received, message_length
FROM phone_texts
JOIN phone_times USING (utc_time)
