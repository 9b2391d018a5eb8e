-- uses: ios_log_rows
-- iOS log events per second, with the whole day's statistics.
WITH seconds AS (
    SELECT study, subject, day, weekday, timeofday, UTC_offset, event, count(*) AS n
    FROM ios_log_rows
    WHERE event <> ''
    GROUP BY ALL
), whole_days AS (
    SELECT study, subject, day,
        round_even(round(min(battery) * 1000, 8), 0) / 1000 AS battery_min,
        round_even(round(max(battery) * 1000, 8), 0) / 1000 AS battery_max,
        round_even(round(var_samp(battery) * 1000, 8), 0) / 1000 AS battery_variance,
        round_even(round(min(memory) * 1000, 8), 0) / 1000 AS memory_min,
        round_even(round(max(memory) * 1000, 8), 0) / 1000 AS memory_max,
        round_even(round(var_samp(memory) * 1000, 8), 0) / 1000 AS memory_variance
    FROM ios_log_rows
    GROUP BY ALL
)
SELECT * FROM seconds JOIN whole_days USING (study, subject, day)
