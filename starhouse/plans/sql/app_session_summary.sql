-- per app session summary; last page from the greatest (ts, itemInSession), ties: greatest page
WITH e AS (SELECT *, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid, make_timestamp(ts * 1000) AS t FROM activity_log)
SELECT sessionId AS session_id, min(uid) AS user_id, min(t) AS session_start, max(t) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS seconds,
       arg_max(page, (ts, itemInSession, page)) AS last_page
FROM e GROUP BY sessionId
