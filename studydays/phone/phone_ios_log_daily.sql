-- uses: ios_log_rows
-- Battery and memory statistics per day.
WITH observed AS (
    SELECT study, subject, day, weekday, UTC_offset,
        round_even(round(min(battery) * 1000, 8), 0) / 1000 AS battery_min,
        round_even(round(max(battery) * 1000, 8), 0) / 1000 AS battery_max,
        round_even(round(var_samp(battery) * 1000, 8), 0) / 1000 AS battery_variance,
        round_even(round(min(memory) * 1000, 8), 0) / 1000 AS memory_min,
        round_even(round(max(memory) * 1000, 8), 0) / 1000 AS memory_max,
        round_even(round(var_samp(memory) * 1000, 8), 0) / 1000 AS memory_variance
    FROM ios_log_rows
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, day)
