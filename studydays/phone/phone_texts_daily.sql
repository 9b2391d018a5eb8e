-- uses: typed_texts
-- Messages per day.
WITH observed AS (
    SELECT study, subject, day, weekday, UTC_offset,
        count(*) FILTER (sent_vs_received = 'received SMS') AS received_sms_counts,
        count(*) FILTER (sent_vs_received = 'sent SMS') AS sent_sms_counts,
        count(*) FILTER (sent_vs_received = 'received MMS') AS received_mms_counts,
        count(*) FILTER (sent_vs_received = 'sent MMS') AS sent_mms_counts,
        count(*) FILTER (received) AS received_total_counts,
        count(*) FILTER (sent) AS sent_total_counts,
        count(DISTINCT number) FILTER (received) AS received_total_unique_numbers,
        count(DISTINCT number) FILTER (sent) AS sent_total_unique_numbers,
        coalesce(round_even(round(min(size) FILTER (received) * 1000, 8), 0) / 1000, 0)
            AS received_total_message_length_min,
        coalesce(round_even(round(min(size) FILTER (sent) * 1000, 8), 0) / 1000, 0)
            AS sent_total_message_length_min,
        coalesce(round_even(round(max(size) FILTER (received) * 1000, 8), 0) / 1000, 0)
            AS received_total_message_length_max,
        coalesce(round_even(round(max(size) FILTER (sent) * 1000, 8), 0) / 1000, 0)
            AS sent_total_message_length_max,
        coalesce(round_even(round(sum(size) FILTER (received) * 1000, 8), 0) / 1000, 0)
            AS received_total_message_length_sum,
        coalesce(round_even(round(sum(size) FILTER (sent) * 1000, 8), 0) / 1000, 0)
            AS sent_total_message_length_sum,
        coalesce(round_even(round(avg(size) FILTER (received) * 1000, 8), 0) / 1000, 0)
            AS received_total_message_length_mean,
        coalesce(round_even(round(avg(size) FILTER (sent) * 1000, 8), 0) / 1000, 0)
            AS sent_total_message_length_mean
    FROM typed_texts
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, day)
