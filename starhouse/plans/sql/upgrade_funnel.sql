-- monthly upgrade funnel: viewed, submitted after viewing, converted to paid plays
WITH e AS (SELECT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid, ts, page, level,
                  year(make_timestamp(ts * 1000)) AS y, month(make_timestamp(ts * 1000)) AS m FROM activity_log),
v AS (SELECT uid, y, m, min(ts) AS fv FROM e WHERE uid IS NOT NULL AND page = 'Upgrade' GROUP BY ALL),
s AS (SELECT v.uid, v.y, v.m, min(e.ts) AS fs FROM v JOIN e ON e.uid = v.uid AND e.y = v.y AND e.m = v.m
      AND e.page = 'SubmitUpgrade' AND e.ts >= v.fv GROUP BY ALL),
c AS (SELECT s.*, EXISTS (SELECT 1 FROM e WHERE e.uid = s.uid AND e.page = 'NextSong' AND e.level = 'paid'
                          AND e.ts > s.fs) AS conv FROM s)
SELECT CAST(v.y AS INTEGER) AS year, CAST(v.m AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS viewed,
       CAST(count(c.uid) AS BIGINT) AS submitted, CAST(count(*) FILTER (WHERE c.conv) AS BIGINT) AS converted
FROM v LEFT JOIN c USING (uid, y, m) GROUP BY ALL
