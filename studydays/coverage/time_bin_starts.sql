-- uses: phone_times
-- The bin of every valid phone time at each frequency, by its start: local for days and longer, else UTC.
WITH placed AS (
    SELECT utc_time, repeated, unnest(['seconds', 'minutes', 'hours']) AS frequency,
        unnest([date_trunc('second', ts), date_trunc('minute', ts), date_trunc('hour', ts)]) AS start,
        false AS is_local
    FROM phone_times
    UNION ALL
    SELECT utc_time, repeated, unnest(['days', 'weeks', 'months', 'quarters', 'years']),
        unnest([
            local_date, local_date - (weekday + 1) % 7, date_trunc('month', local_date),
            date_trunc('quarter', local_date), date_trunc('year', local_date)
        ]),
        true
    FROM phone_times
)
SELECT utc_time, frequency, start, is_local
FROM placed
WHERE NOT (repeated AND frequency = 'seconds')
