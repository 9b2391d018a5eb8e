-- uses: phone_times, consented
-- The rows of phone_calls that lie on a study calendar.
SELECT *, (local_date - consent_date + 1)::INTEGER AS day
FROM phone_calls
JOIN phone_times USING (utc_time)
JOIN consented USING (study, subject)
WHERE NOT repeated
