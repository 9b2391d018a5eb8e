-- uses: device_rows, listed_subjects
-- Device rows without a usable consent or from before its date.
WITH judged AS (
    SELECT r.*,
        CASE WHEN l.subject IS NULL THEN 'not_listed' WHEN consent_date IS NULL THEN 'bad_date'
            WHEN local_date < consent_date THEN 'before_consent' END AS reason
    FROM device_rows r
    LEFT JOIN listed_subjects l ON l.study = r.study AND l.subject = r.subject
)
SELECT study, subject, source, reason, count(*) AS n_rows, count(DISTINCT upload_id) AS n_uploads,
    min(local_date) AS first_date, max(local_date) AS last_date
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
