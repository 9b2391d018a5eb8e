-- uses: protocol_series
-- One row per BOLD series.
SELECT study, subject, session_dir, day, weekday, timeofday, XNAT_sessionID, seriesNum, seriesType, seriesDesc,
    frameNum, seriesDurationSec
FROM protocol_series
WHERE seriesType = 'bold'
