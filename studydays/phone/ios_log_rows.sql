-- uses: calendar_events
-- The iOS log, with only finite measures.
SELECT * REPLACE (
    CASE WHEN isfinite(battery) THEN battery END AS battery,
    CASE WHEN isfinite(memory) THEN memory END AS memory
)
FROM calendar_events
WHERE stream = 'ios_log'
