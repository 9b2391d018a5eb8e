-- uses: protocol_series
-- Imaging series once every header has arrived.
SELECT study, subject, session_dir, seriesNum, day, seriesDesc, seriesType, tr, frameNum, seriesDurationSec,
    n_files, last_received_at
FROM protocol_series
