-- The name under which each motion stream, and the app log, appears in reports.
WITH streams AS (
    SELECT stream FROM phone_motion UNION SELECT 'app_log'
), titled AS (
    SELECT stream, regexp_extract_all(stream, '\pL+|[^\pL_]+') AS runs,
        coalesce(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], ''), '') AS title
    FROM streams
)
SELECT stream, if(contains(stream, '_'), lower(title[1]) || title[2:], stream) AS category
FROM titled
