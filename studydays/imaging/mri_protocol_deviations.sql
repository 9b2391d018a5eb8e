-- uses: protocol_series
-- Settings that differ from the usual ones.
WITH settings AS (
    SELECT study, subject, session_dir, seriesNum,
        unnest(['tr', 'te', 'sliceThickness', 'flipAngle']) AS setting, seriesDesc,
        unnest([tr, te, sliceThickness, flipAngle]) AS actual_value
    FROM protocol_series
), usual AS (
    SELECT study, seriesDesc, setting, actual_value AS usual_value, count(*) AS usual_series
    FROM settings
    WHERE actual_value IS NOT NULL
    GROUP BY study, seriesDesc, setting, actual_value
    QUALIFY row_number() OVER (PARTITION BY study, seriesDesc, setting ORDER BY count(*) DESC, actual_value) = 1
)
SELECT *
FROM settings
JOIN usual USING (study, seriesDesc, setting)
WHERE actual_value IS DISTINCT FROM usual_value
