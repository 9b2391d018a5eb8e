-- uses: phone_times
-- Phone events per period, where a period's first day counts in the one before.
WITH placed AS (
    SELECT study, subject, stream, local_date - 1 AS eve, unnest(['weeks', 'months', 'quarters', 'years']) AS frequency,
        unnest([
            eve - weekday % 7, date_trunc('month', eve), date_trunc('quarter', eve), date_trunc('year', eve)
        ])::TIMESTAMP AS start
    FROM phone_events
    JOIN phone_times USING (utc_time)
)
SELECT study, subject, stream, frequency, timezone('UTC', timezone('America/New_York', start)) AS bin_start,
    count(*) AS n_rows
FROM placed
GROUP BY ALL
