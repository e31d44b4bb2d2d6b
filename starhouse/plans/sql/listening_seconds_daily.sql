-- seconds played per day and per playing listener
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, sum(length) AS seconds,
       CAST(count(DISTINCT NULLIF(userId, '')) AS BIGINT) AS listeners,
       CASE WHEN count(DISTINCT NULLIF(userId, '')) > 0 THEN sum(length) / count(DISTINCT NULLIF(userId, '')) END
         AS seconds_per_listener
FROM activity_log WHERE page = 'NextSong' GROUP BY ALL
