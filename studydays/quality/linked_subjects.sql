-- Subjects connected by shared phones.
WITH RECURSIVE uses AS (
    SELECT [study, subject] AS member, nullif(device_id, '') AS device FROM phone_motion
    UNION SELECT [study, subject], nullif(device_id, '') FROM phone_events
), reach AS (
    SELECT member, member AS other FROM uses
    UNION
    SELECT reach.member, sharer.member
    FROM reach
    JOIN uses ON uses.member = reach.other
    JOIN uses sharer ON sharer.device = uses.device
)
SELECT reach.member[1] AS study, reach.member[2] AS subject,
    min(other)[1] AS group_study, min(other)[2] AS group_subject,
    count(DISTINCT other) AS n_subjects, count(DISTINCT device) AS n_devices
FROM reach
JOIN uses ON uses.member = reach.other
GROUP BY reach.member
