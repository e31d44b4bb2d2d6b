-- most frequent successor of each title in transitions before 2026-02-01 (ties: smallest)
WITH d AS (SELECT DISTINCT * FROM activity_log),
p AS (SELECT sessionId, ts, itemInSession, upper(replace(song, 'ß', 'ss')) AS title FROM d
      WHERE page = 'NextSong' AND song IS NOT NULL),
t AS (SELECT lag(title) OVER w AS from_title, lag(ts) OVER w AS from_ts, title AS to_title,
             row_number() OVER w AS rn FROM p WINDOW w AS (PARTITION BY sessionId ORDER BY ts, itemInSession, title)),
c AS (SELECT from_title, to_title, count(*) AS n FROM t
      WHERE rn > 1 AND make_timestamp(from_ts * 1000) < TIMESTAMP '2026-02-01 00:00:00' GROUP BY ALL)
SELECT from_title, arg_min(to_title, (-n, to_title)) AS predicted FROM c GROUP BY from_title
