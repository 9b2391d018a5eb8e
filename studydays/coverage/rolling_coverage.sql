-- uses: calendar_motion
-- Accelerometer coverage over a moving week.
WITH observed AS (
    SELECT study, subject, day, count(DISTINCT hour(local_ts))::INTEGER AS n
    FROM calendar_motion
    WHERE stream = 'accelerometer'
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, unnest(range(1, max(day) + 1))::INTEGER AS day FROM observed GROUP BY study, subject
), weeks AS (
    SELECT study, subject, day, coalesce(n, 0) AS covered_hours,
        coalesce(sum(n) OVER week, 0)::INTEGER AS hours_7d, (count(n) OVER week)::INTEGER AS days_7d
    FROM every_day
    LEFT JOIN observed USING (study, subject, day)
    WINDOW week AS (PARTITION BY study, subject ORDER BY day ROWS 6 PRECEDING)
)
SELECT *,
    CASE WHEN day >= 14 THEN lag(hours_7d, 7) OVER (PARTITION BY study, subject ORDER BY day)
    END AS previous_hours_7d,
    coalesce(hours_7d < previous_hours_7d / 2, false) AS dropped
FROM weeks
