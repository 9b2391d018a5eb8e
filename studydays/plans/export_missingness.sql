-- uses: time_bin_starts
-- The percentage of empty bins per motion stream and frequency.
WITH shares AS (
    SELECT study, subject, stream, frequency, count(DISTINCT start) AS occupied,
        1 + if(frequency = 'weeks', date_diff('day', min(start), max(start)) // 7,
            date_diff(frequency, min(start), max(start))) AS span,
        round_even(round(100 * (1 - occupied / span) * 1000, 8), 0) / 1000 AS missing
    FROM phone_motion
    JOIN time_bin_starts USING (utc_time)
    GROUP BY study, subject, stream, frequency
)
SELECT study, subject, stream,
    max(missing) FILTER (frequency = 'seconds') AS seconds,
    max(missing) FILTER (frequency = 'minutes') AS minutes,
    max(missing) FILTER (frequency = 'hours') AS hours,
    max(missing) FILTER (frequency = 'days') AS days,
    max(missing) FILTER (frequency = 'weeks') AS weeks,
    max(missing) FILTER (frequency = 'months') AS months,
    max(missing) FILTER (frequency = 'quarters') AS quarters,
    max(missing) FILTER (frequency = 'years') AS years
FROM shares
GROUP BY ALL
