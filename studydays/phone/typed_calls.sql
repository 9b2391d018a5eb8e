-- uses: calendar_calls
-- Calls with their number, and their duration under its direction.
SELECT *, nullif(hashed_phone_number, '') AS number,
    CASE WHEN call_type = 'Incoming Call' THEN duration_in_seconds END AS incoming,
    CASE WHEN call_type = 'Outgoing Call' THEN duration_in_seconds END AS outgoing
FROM calendar_calls
