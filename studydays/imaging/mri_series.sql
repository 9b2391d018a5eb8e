-- uses: protocol_series
-- One row per protocol series.
SELECT study, subject, session_dir, seriesNum, day, weekday, timeofday, XNAT_sessionID, seriesDesc, seriesType,
    tr, te, sliceThickness, flipAngle, frameNum, seriesDurationSec
FROM protocol_series
