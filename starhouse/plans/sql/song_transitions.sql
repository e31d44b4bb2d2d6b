-- title-to-title transitions within app sessions, with shares
WITH d AS (SELECT DISTINCT * FROM activity_log),
p AS (SELECT sessionId, ts, itemInSession, upper(replace(song, 'ß', 'ss')) AS title FROM d
      WHERE page = 'NextSong' AND song IS NOT NULL),
t AS (SELECT lag(title) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession, title) AS from_title,
             title AS to_title,
             row_number() OVER (PARTITION BY sessionId ORDER BY ts, itemInSession, title) AS rn FROM p),
c AS (SELECT from_title, to_title, count(*) AS transitions FROM t WHERE rn > 1 GROUP BY ALL)
SELECT from_title, to_title, CAST(transitions AS BIGINT) AS transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_title) AS from_share
FROM c
