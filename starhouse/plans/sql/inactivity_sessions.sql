-- listener sessions split at 30 idle minutes
WITH e AS (SELECT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid, ts, page FROM activity_log),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= 1800000 THEN 1 ELSE 0 END AS new
      FROM e WHERE uid IS NOT NULL WINDOW w AS (PARTITION BY uid ORDER BY ts)),
n AS (SELECT *, sum(new) OVER (PARTITION BY uid ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT uid AS user_id, CAST(sn AS INTEGER) AS session_number, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays
FROM n GROUP BY uid, sn
