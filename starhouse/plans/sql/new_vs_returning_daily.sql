-- per day: first-time and returning playing listeners
WITH d AS (SELECT DISTINCT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid, CAST(make_timestamp(ts * 1000) AS DATE) AS day
           FROM activity_log WHERE page = 'NextSong'),
f AS (SELECT uid, min(day) AS first_day FROM d WHERE uid IS NOT NULL GROUP BY uid)
SELECT day, CAST(count(*) FILTER (WHERE day = first_day) AS BIGINT) AS new_listeners,
       CAST(count(*) FILTER (WHERE day > first_day) AS BIGINT) AS returning_listeners
FROM d JOIN f USING (uid) GROUP BY day
