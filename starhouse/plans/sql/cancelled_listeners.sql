-- listeners who cancelled, with their activity before it (level ties: smallest)
WITH e AS (SELECT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid, ts, page, level,
                  CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM activity_log),
c AS (SELECT uid, min(ts) AS cancel_ms, arg_min(level, (ts, level)) AS level FROM e
      WHERE uid IS NOT NULL AND page = 'CancelConfirm' GROUP BY uid)
SELECT c.uid AS user_id, make_timestamp(c.cancel_ms * 1000) AS cancel_time, c.level,
       CAST(count(DISTINCT e.day) AS BIGINT) AS days_active,
       CAST(count(e.ts) FILTER (WHERE e.page = 'NextSong') AS BIGINT) AS plays
FROM c LEFT JOIN e ON e.uid = c.uid AND e.ts < c.cancel_ms GROUP BY c.uid, c.cancel_ms, c.level
