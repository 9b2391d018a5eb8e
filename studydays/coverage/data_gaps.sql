-- uses: phone_motion_daily
-- Runs of empty days.
WITH empty_days AS (
    SELECT *, day - row_number() OVER (PARTITION BY study, subject, stream ORDER BY day) AS run
    FROM phone_motion_daily
    WHERE data_points IS NULL
)
SELECT study, subject, stream, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS n_days,
    min(day) = 1 AS is_leading,
    row_number() OVER (PARTITION BY study, subject, stream ORDER BY count(*) DESC, min(day)) = 1 AS is_longest
FROM empty_days
GROUP BY study, subject, stream, run
