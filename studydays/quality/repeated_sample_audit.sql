-- uses: calendar_motion
-- Rows and distinct samples per day.
WITH samples AS (
    SELECT study, subject, stream, day, device_id, ts, [if(isfinite(axis), axis, NULL) FOR axis IN [x, y, z]] AS axes,
        count(*) AS copies, count(DISTINCT upload_id) AS uploads
    FROM calendar_motion
    GROUP BY ALL
)
SELECT study, subject, stream, day, sum(copies)::BIGINT AS n_rows, count(*) AS n_samples,
    count(*) FILTER (uploads > 1) AS n_resent, sum(copies) / count(*) AS inflation
FROM samples
GROUP BY ALL
