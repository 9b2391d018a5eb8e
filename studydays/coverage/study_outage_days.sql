-- uses: phone_times
-- Dates on which at most a fifth of the expected subjects sent motion data.
WITH dates AS (
    SELECT DISTINCT study, subject, local_date, true AS reports FROM phone_motion JOIN phone_times USING (utc_time)
), spans AS (
    SELECT study, subject,
        unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date
    FROM dates
    GROUP BY study, subject
)
SELECT study, local_date, count(*) AS expected, count(reports) AS reporting
FROM spans
LEFT JOIN dates USING (study, subject, local_date)
GROUP BY ALL
HAVING expected >= 5 AND reporting * 5 <= expected
