-- per day and level: plays, listeners and seconds
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT NULLIF(userId, '')) AS BIGINT) AS listeners, sum(length) AS seconds
FROM activity_log WHERE page = 'NextSong' GROUP BY ALL
