, seen AS (
    SELECT DISTINCT event_id, user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
paused AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 6 HOUR, false) AS pause FROM seen
),
visits AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM paused
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM visits GROUP BY user_id, visit
