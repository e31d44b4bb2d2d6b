-- plays and listeners for each day of the week (0 = Sunday)
WITH p AS (SELECT CAST(dayofweek(make_timestamp(ts * 1000)) AS INTEGER) AS weekday, NULLIF(userId, '') AS listener
           FROM activity_log WHERE page = 'NextSong')
SELECT d.weekday, CAST(count(p.weekday) AS BIGINT) AS plays, CAST(count(DISTINCT p.listener) AS BIGINT) AS listeners
FROM (SELECT CAST(range AS INTEGER) AS weekday FROM range(7)) d LEFT JOIN p USING (weekday) GROUP BY d.weekday
