-- uses: calendar_wrist
-- Daily statistics of each wrist sensor.
WITH readings AS (
    SELECT study, subject, day, unnest(['lux', 'temperature', 'magnitude']) AS measure,
        unnest([lux, temperature, sqrt(x * x + y * y + z * z)]) AS value
    FROM calendar_wrist
)
SELECT study, subject, day, measure, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
    sum(value) AS sum_value, avg(value) AS mean_value, var_samp(value) AS variance
FROM readings
WHERE isfinite(value)
GROUP BY ALL
