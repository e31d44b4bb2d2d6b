-- per listener activity summary
WITH e AS (SELECT *, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid, make_timestamp(ts * 1000) AS t FROM activity_log)
SELECT uid AS user_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       CAST(count(DISTINCT upper(replace(song, 'ß', 'ss'))) FILTER (WHERE page = 'NextSong') AS BIGINT) AS titles,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS seconds,
       min(t) AS first_event, max(t) AS last_event, CAST(count(DISTINCT sessionId) AS BIGINT) AS sessions
FROM e WHERE uid IS NOT NULL GROUP BY uid
