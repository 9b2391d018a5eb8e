-- uses: calendar_events
-- Every phone event on the study calendar.
SELECT upload_id, study, subject, stream, date_trunc('second', ts) AS ts, day, weekday, timeofday, UTC_offset
FROM calendar_events
