-- plays and listeners for each hour of the day
WITH p AS (SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, NULLIF(userId, '') AS listener
           FROM activity_log WHERE page = 'NextSong')
SELECT h.hour, CAST(count(p.hour) AS BIGINT) AS plays, CAST(count(DISTINCT p.listener) AS BIGINT) AS listeners
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h LEFT JOIN p USING (hour) GROUP BY h.hour
