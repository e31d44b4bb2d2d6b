-- active listeners and their events per UTC hour
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, CAST(count(DISTINCT userId) AS BIGINT) AS active,
       CAST(count(*) AS BIGINT) AS events
FROM activity_log WHERE userId IS NOT NULL AND userId <> '' GROUP BY ALL
