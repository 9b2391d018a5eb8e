-- uses: listed_subjects
-- The subjects with a consent date.
SELECT * FROM listed_subjects WHERE consent_date IS NOT NULL
