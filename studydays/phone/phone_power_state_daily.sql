-- uses: calendar_events
-- Power events per day.
WITH counted AS (
    SELECT study, subject, day, weekday, UTC_offset,
        count(*) FILTER (event = 'Device Idle (Doze) state change signal received; device in idle state.')
            AS idle,
        count(*) FILTER (event = 'Device Idle (Doze) state change signal received; device not in idle state.')
            AS not_idle,
        count(*) FILTER (event = 'Device shut down signal received') AS shutdown,
        count(*) FILTER (event = 'Power connected') AS power_connected,
        count(*) FILTER (event = 'Power disconnected') AS power_disconnected,
        count(*) FILTER (event = 'Screen turned off') AS screen_off,
        count(*) FILTER (event = 'Screen turned on') AS screen_on,
        count(*) FILTER (event = 'Charging') AS charging,
        count(*) FILTER (event = 'Full') AS "full",
        count(*) FILTER (event = 'Locked') AS locked,
        count(*) FILTER (event = 'Unlocked') AS unlocked,
        count(*) FILTER (event = 'Unplugged') AS unplugged,
        count(*) FILTER (event <> '') AS labelled
    FROM calendar_events
    WHERE stream = 'power_state'
    GROUP BY ALL
), observed AS (
    SELECT * EXCLUDE (labelled),
        labelled - (idle + not_idle + shutdown + power_connected + power_disconnected + screen_off + screen_on
            + charging + "full" + locked + unlocked + unplugged) AS other_events
    FROM counted
), every_day AS (
    SELECT study, subject, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY study, subject
)
SELECT * FROM observed FULL JOIN every_day USING (study, subject, day)
