-- uses: calendar_rows
-- Subjects still sending phone data, per study and week.
WITH days AS (
    SELECT DISTINCT study, subject, day, (day + 6) // 7 AS week
    FROM calendar_rows
    WHERE source IN ('phone_motion', 'phone_events') AND day >= 1
), weeks AS (
    SELECT study, unnest(range(1, max(week) + 1))::INTEGER AS study_week FROM days GROUP BY study
)
SELECT study, study_week, enrolled,
    count(DISTINCT subject) FILTER (week = study_week) AS active,
    count(DISTINCT subject) FILTER (week >= study_week) AS retained,
    retained / enrolled AS retention,
    count(*) FILTER (week = study_week) AS subject_days
FROM weeks
JOIN days USING (study)
JOIN (SELECT study, count(*) AS enrolled FROM consented GROUP BY study) USING (study)
GROUP BY study, study_week, enrolled
