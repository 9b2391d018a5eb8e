-- uses: time_bin_starts
-- Motion samples and their values per occupied bin.
SELECT study, subject, stream, frequency,
    if(is_local, timezone('UTC', timezone('America/New_York', start)), start) AS bin_start,
    count(*) AS n_rows, count(accuracy) AS n_accuracy,
    count(*) FILTER (isfinite(x)) AS n_x,
    count(*) FILTER (isfinite(y)) AS n_y,
    count(*) FILTER (isfinite(z)) AS n_z
FROM phone_motion
JOIN time_bin_starts USING (utc_time)
GROUP BY ALL
