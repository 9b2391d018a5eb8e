-- uses: phone_motion_daily, phone_app_log_daily, stream_categories
-- Every line of the daily motion and app log reports.
WITH report_rows AS (
    SELECT study, subject, stream, day, weekday, UTC_offset, data_points AS n, 'data_points' AS measure
    FROM phone_motion_daily
    UNION ALL
    SELECT study, subject, 'app_log', day, weekday, UTC_offset, events, 'events' FROM phone_app_log_daily
), numbered AS (
    SELECT study, subject, category, measure,
        replace(format('{}-{}-phone_{}_summary_daily-day{}to{}.csv', study, subject, category,
            min(day) OVER series, max(day) OVER series), '/', '%2F') AS file_name,
        (1 + row_number() OVER (series ORDER BY day, UTC_offset))::INTEGER AS line_no,
        ['', day::VARCHAR, '', weekday::VARCHAR, study, subject, 'phone', category, UTC_offset, n::VARCHAR] AS cells
    FROM report_rows
    JOIN stream_categories USING (stream)
    WINDOW series AS (PARTITION BY study, subject, stream)
)
SELECT study, subject, category, file_name, line_no,
    array_to_string([
        if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
        FOR cell IN cells
    ], ',') AS line
FROM numbered
UNION ALL
SELECT study, subject, category, file_name, 1,
    'reftime,day,timeofday,weekday,study,subject,datatype,category,UTC_offset,' || measure
FROM numbered
WHERE line_no = 2
