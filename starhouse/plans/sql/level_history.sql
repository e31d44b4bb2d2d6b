-- level validity intervals per listener
WITH e AS (SELECT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid, ts, level FROM activity_log),
s AS (SELECT *, lag(level) OVER (PARTITION BY uid ORDER BY ts, level) AS prev,
             row_number() OVER (PARTITION BY uid ORDER BY ts, level) AS rn
      FROM e WHERE uid IS NOT NULL),
r AS (SELECT DISTINCT uid, level, ts FROM s WHERE rn = 1 OR prev IS DISTINCT FROM level)
SELECT uid AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY uid ORDER BY ts, level) * 1000) AS valid_to,
       lead(ts) OVER (PARTITION BY uid ORDER BY ts, level) IS NULL AS is_current
FROM r
