-- uses: device_rows, consented
-- The rows of all device tables that lie on a study calendar.
SELECT *, (local_date - consent_date + 1)::INTEGER AS day
FROM device_rows
JOIN consented USING (study, subject)
WHERE NOT repeated
