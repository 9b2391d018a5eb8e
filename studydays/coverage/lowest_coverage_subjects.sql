-- uses: calendar_rows
-- Each study's ten least covered subjects.
WITH early AS (
    SELECT study, subject, day
    FROM calendar_rows
    WHERE source IN ('phone_motion', 'phone_events', 'wrist_samples') AND day BETWEEN 1 AND 30
), totals AS (
    SELECT study, subject, count(DISTINCT day)::INTEGER AS covered_days, count(day) AS n_rows
    FROM consented
    LEFT JOIN early USING (study, subject)
    GROUP BY ALL
)
SELECT study, subject,
    row_number() OVER (PARTITION BY study ORDER BY covered_days, n_rows, subject)::INTEGER AS place,
    covered_days, n_rows
FROM totals
QUALIFY place <= 10
