-- plays cut off by the session's next play before half the song, per level and hour
WITH p AS (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong'),
k AS (SELECT *, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession) AS next_ts
      FROM (SELECT DISTINCT sessionId, ts, itemInSession FROM p)),
j AS (SELECT level, CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS h, (next_ts - ts) / 1000 < length / 2 AS skip
      FROM p JOIN k USING (sessionId, ts, itemInSession) WHERE next_ts IS NOT NULL AND length > 0)
SELECT level, h AS hour, count(*) AS plays, count(*) FILTER (skip) AS skipped, count(*) FILTER (skip) / count(*) AS skip_rate
FROM j GROUP BY GROUPING SETS ((level, h), (level))
