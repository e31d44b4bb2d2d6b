-- per month: playing listeners by level, and plays
WITH p AS (SELECT make_timestamp(ts * 1000) AS t, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid, level
           FROM activity_log WHERE page = 'NextSong')
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(count(DISTINCT uid) AS BIGINT) AS players,
       CAST(count(DISTINCT uid) FILTER (WHERE level = 'free') AS BIGINT) AS free_players,
       CAST(count(DISTINCT uid) FILTER (WHERE level = 'paid') AS BIGINT) AS paid_players,
       CAST(count(*) AS BIGINT) AS plays
FROM p GROUP BY ALL
