WITH log AS (SELECT DISTINCT * FROM activity_log WHERE page IN ('NextSong', 'ThumbsUp', 'ThumbsDown', 'AddToPlaylist')),
given AS (SELECT row_number() OVER () AS n, * FROM log WHERE page <> 'NextSong'),
plays AS (
    SELECT sessionId, ts, itemInSession, song, artist FROM log WHERE page = 'NextSong'
    QUALIFY row_number() OVER (PARTITION BY sessionId, ts, itemInSession ORDER BY song NULLS LAST, artist NULLS LAST) = 1)
SELECT g.sessionId AS session_id, make_timestamp(g.ts * 1000) AS event_time, g.itemInSession AS item_in_session, g.page,
       p.song, p.artist, make_timestamp(p.ts * 1000) AS play_time
FROM given g LEFT JOIN plays p
  ON p.sessionId = g.sessionId AND (p.ts < g.ts OR (p.ts = g.ts AND p.itemInSession < g.itemInSession))
QUALIFY row_number() OVER (PARTITION BY g.n ORDER BY p.ts DESC, p.itemInSession DESC) = 1
