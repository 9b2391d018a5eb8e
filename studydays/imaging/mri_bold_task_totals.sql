-- uses: protocol_series
-- BOLD runs, frames and scan time per session and task.
SELECT study, subject, session_dir, CASE WHEN task LIKE 'REST%' THEN 'REST' ELSE task END AS boldType,
    min(day) AS day, count(*) AS n_series, sum(frameNum)::BIGINT AS frames, sum(seriesDurationSec) AS duration_sec
FROM (SELECT *, string_split(seriesDesc, '_')[-1] AS task FROM protocol_series WHERE seriesType = 'bold')
GROUP BY ALL
