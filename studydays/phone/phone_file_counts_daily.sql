-- uses: data_files, consented
-- Files per day of the streams that are counted by name.
WITH stamped AS (
    SELECT study, subject, stream,
        CASE WHEN stream IN ('gps', 'devicemotion') AND file_name[20:] IN ('.csv', '.csv.lock') THEN 'hours'
            WHEN stream = 'audio_recordings' AND file_name[20:] IN ('.wav', '.mp4', '.wav.lock', '.mp4.lock')
                THEN 'recordings'
            WHEN stream = 'survey_answers' AND file_name[20:] = '.csv' THEN 'surveys' END AS measure,
        try_cast(replace(file_name[:19], '_', ':') AS TIMESTAMP) AS ts,
        timezone('UTC', ts) AS instant,
        timezone('America/New_York', instant) AS local_ts
    FROM data_files
    WHERE regexp_matches(file_name, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3])_[0-5]\d_[0-5]\d') AND file_name >= '0001'
), observed AS (
    SELECT study, subject, stream, measure, (local_ts::DATE - consent_date + 1)::INTEGER AS day,
        isodow(local_ts)::INTEGER AS weekday,
        printf('%+05d', hour(local_ts - ts) * 100 + minute(local_ts - ts)) AS UTC_offset,
        count(*) AS n
    FROM stamped
    JOIN consented USING (study, subject)
    WHERE measure IS NOT NULL AND local_ts NOT IN (
        timezone('America/New_York', instant - INTERVAL 1 HOUR),
        timezone('America/New_York', instant + INTERVAL 1 HOUR)
    )
    GROUP BY ALL
), every_day AS (
    SELECT study, subject, stream, measure, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject, stream, measure
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, stream, measure, day)
