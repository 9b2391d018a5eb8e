-- uses: calendar_rows
-- Rows per day from each device table.
WITH days AS (
    SELECT study, subject, consent_date, day FROM calendar_rows
    UNION
    SELECT study, subject, consent_date, unnest(range(1, max(day) + 1))::INTEGER
    FROM calendar_rows
    GROUP BY study, subject, consent_date
)
SELECT study, subject, day, days.consent_date + (day - 1) AS local_date,
    count(*) FILTER (source = 'phone_motion') AS n_motion,
    count(*) FILTER (source = 'phone_events') AS n_events,
    count(*) FILTER (source = 'phone_scans') AS n_scans,
    count(*) FILTER (source = 'phone_calls') AS n_calls,
    count(*) FILTER (source = 'phone_texts') AS n_texts,
    count(*) FILTER (source = 'wrist_samples') AS n_wrist,
    count(DISTINCT source)::INTEGER AS n_sources
FROM days
LEFT JOIN calendar_rows USING (study, subject, day)
GROUP BY ALL
