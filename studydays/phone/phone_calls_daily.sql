-- uses: typed_calls
-- Calls per day.
WITH observed AS (
    SELECT study, subject, day, weekday, UTC_offset,
        count(*) FILTER (call_type = 'Incoming Call') AS incoming_call_counts,
        count(*) FILTER (call_type = 'Outgoing Call') AS outgoing_call_counts,
        count(*) FILTER (call_type = 'Missed Call') AS missed_call_counts,
        coalesce(min(incoming), 0) AS incoming_call_duration_in_seconds_min,
        coalesce(min(outgoing), 0) AS outgoing_call_duration_in_seconds_min,
        coalesce(max(incoming), 0) AS incoming_call_duration_in_seconds_max,
        coalesce(max(outgoing), 0) AS outgoing_call_duration_in_seconds_max,
        coalesce(sum(incoming), 0)::BIGINT AS incoming_call_duration_in_seconds_sum,
        coalesce(sum(outgoing), 0)::BIGINT AS outgoing_call_duration_in_seconds_sum,
        coalesce(round_even(round(avg(incoming) * 1000, 8), 0) / 1000, 0) AS incoming_call_duration_in_seconds_mean,
        coalesce(round_even(round(avg(outgoing) * 1000, 8), 0) / 1000, 0) AS outgoing_call_duration_in_seconds_mean,
        count(DISTINCT number) FILTER (call_type = 'Incoming Call') AS incoming_call_unique_numbers,
        count(DISTINCT number) FILTER (call_type = 'Missed Call') AS missed_call_unique_numbers,
        count(DISTINCT number) FILTER (call_type = 'Outgoing Call') AS outgoing_call_unique_numbers
    FROM typed_calls
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, day)
