-- uses: calendar_texts
-- Messages with their direction, number and numeric length.
SELECT *, nullif(hashed_phone_number, '') AS number,
    sent_vs_received IN ('received SMS', 'received MMS') AS received,
    sent_vs_received IN ('sent SMS', 'sent MMS') AS sent,
    CASE WHEN regexp_full_match(message_length, '\d+(\.\d+)?') THEN try_cast(message_length AS DOUBLE) END AS size
FROM calendar_texts
