-- uses: time_bin_starts
-- Radio scans as dense series.
WITH occupied AS (
    SELECT study, subject, stream, bins.frequency, is_local, start, count(*) AS n_rows
    FROM phone_scans
    JOIN time_bin_starts bins USING (utc_time)
    WHERE bins.frequency NOT IN ('seconds', 'minutes')
    GROUP BY ALL
), grid AS (
    SELECT study, subject, stream, frequency, is_local,
        unnest(generate_series(min(start), max(start), ('1 ' || frequency)::INTERVAL)) AS start
    FROM occupied
    GROUP BY study, subject, stream, frequency, is_local
)
SELECT study, subject, stream, frequency,
    if(is_local, timezone('UTC', timezone('America/New_York', start)), start) AS bin_start,
    coalesce(n_rows, 0) AS n_rows
FROM grid
LEFT JOIN occupied USING (study, subject, stream, frequency, is_local, start)
