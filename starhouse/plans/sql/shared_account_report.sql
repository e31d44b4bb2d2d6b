-- listeners with several app sessions open at the same instant
WITH s AS (SELECT CAST(userId AS INTEGER) AS u, sessionId, min(ts) AS a, max(ts) AS b FROM activity_log WHERE userId <> '' GROUP BY ALL),
e AS (SELECT u, t, sum(d) AS d FROM (SELECT u, a AS t, 1 AS d FROM s WHERE a < b UNION ALL SELECT u, b, -1 FROM s WHERE a < b) GROUP BY ALL),
o AS (SELECT u, t, sum(d) OVER w AS n, lead(t) OVER w AS until FROM e WINDOW w AS (PARTITION BY u ORDER BY t)),
r AS (SELECT u, max(n) AS m, sum(until - t) FILTER (n > 1) AS ms, min(t) FILTER (n > 1) AS t FROM o GROUP BY u HAVING max(n) > 1)
SELECT u AS user_id, (SELECT count(*) FROM s WHERE s.u = r.u) AS sessions, CAST(m AS BIGINT) AS max_open,
       CAST(ms AS BIGINT) AS overlap_ms, make_timestamp(t * 1000) AS first_overlap
FROM r
