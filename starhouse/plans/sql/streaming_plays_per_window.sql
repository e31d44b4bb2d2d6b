-- plays and listeners per five-minute window
WITH p AS (SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(ts * 1000)) AS ws, NULLIF(userId, '') AS listener
           FROM activity_log WHERE page = 'NextSong')
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT listener) AS BIGINT) AS listeners
FROM p GROUP BY ws
