-- per day: active listeners, playing listeners, paid playing listeners
WITH e AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid,
                  page, level FROM activity_log)
SELECT day, CAST(count(DISTINCT uid) AS BIGINT) AS active,
       CAST(count(DISTINCT uid) FILTER (WHERE page = 'NextSong') AS BIGINT) AS players,
       CAST(count(DISTINCT uid) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS BIGINT) AS paid_players
FROM e WHERE uid IS NOT NULL GROUP BY day
