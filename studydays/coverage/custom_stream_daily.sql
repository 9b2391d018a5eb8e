-- A table of app events, summarised per user and day.
WITH timed AS (
    SELECT *, timezone('UTC', ts) AS instant, timezone('America/New_York', instant) AS local_ts FROM events
), observed AS (
    SELECT user_id, (local_ts::DATE - DATE '2024-01-01' + 1)::INTEGER AS day,
        isodow(local_ts)::INTEGER AS weekday,
        printf('%+05d', hour(local_ts - ts) * 100 + minute(local_ts - ts)) AS UTC_offset,
        count(*) AS n_events,
        count(*) FILTER (event_type = 'view') AS n_view,
        count(*) FILTER (event_type = 'click') AS n_click,
        count(*) FILTER (event_type = 'purchase') AS n_purchase,
        count(*) FILTER (event_type = 'signup') AS n_signup,
        count(*) FILTER (event_type = 'error') AS n_error,
        count(DISTINCT props) AS unique_props,
        min(value) FILTER (isfinite(value)) AS value_min,
        max(value) FILTER (isfinite(value)) AS value_max,
        avg(value) FILTER (isfinite(value)) AS value_mean
    FROM timed
    WHERE user_id IS NOT NULL AND local_ts NOT IN (
        timezone('America/New_York', instant - INTERVAL 1 HOUR),
        timezone('America/New_York', instant + INTERVAL 1 HOUR)
    )
    GROUP BY ALL
), every_day AS (
    SELECT user_id, unnest(range(1, max(day) + 1))::INTEGER AS day
    FROM observed
    GROUP BY user_id
)
SELECT * FROM observed FULL JOIN every_day USING (user_id, day)
