-- uses: wrist_times, consented
-- The rows of wrist_samples that lie on a study calendar.
SELECT *, (local_date - consent_date + 1)::INTEGER AS day
FROM wrist_samples
JOIN wrist_times USING (local_time)
JOIN consented USING (study, subject)
WHERE NOT repeated
