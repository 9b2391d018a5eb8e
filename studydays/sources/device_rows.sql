-- uses: phone_times, wrist_times
-- The validly timed rows of all six device tables.
WITH phones AS (
    SELECT 'phone_motion' AS source, study, subject, stream, upload_id, utc_time FROM phone_motion
    UNION ALL SELECT 'phone_events', study, subject, stream, upload_id, utc_time FROM phone_events
    UNION ALL SELECT 'phone_scans', study, subject, stream, upload_id, utc_time FROM phone_scans
    UNION ALL SELECT 'phone_calls', study, subject, stream, upload_id, utc_time FROM phone_calls
    UNION ALL SELECT 'phone_texts', study, subject, stream, upload_id, utc_time FROM phone_texts
)
SELECT source, study, subject, stream, upload_id, ts, local_date, repeated
FROM phones JOIN phone_times USING (utc_time)
UNION ALL
SELECT 'wrist_samples', study, subject, NULL, upload_id, ts, local_date, repeated
FROM wrist_samples JOIN wrist_times USING (local_time)
