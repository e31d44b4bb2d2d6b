-- feedback credited to the latest earlier play of the session, and plays to all songs they match
WITH d AS (SELECT DISTINCT * FROM activity_log),
p AS (SELECT sessionId, ts, itemInSession, song, CAST(CAST(length AS VARCHAR) AS DECIMAL(18,5)) AS len FROM d WHERE page = 'NextSong'),
h AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY sessionId, ts, itemInSession ORDER BY song NULLS LAST, len NULLS LAST) = 1),
f AS (SELECT sessionId, page, ts * 100000 + itemInSession AS at FROM d WHERE page IN ('ThumbsUp', 'ThumbsDown', 'AddToPlaylist')),
c AS (SELECT f.page, h.song, h.len FROM f ASOF JOIN (SELECT *, ts * 100000 + itemInSession AS at FROM h) h
      ON f.sessionId = h.sessionId AND f.at > h.at),
r AS (SELECT 'NextSong' AS page, song, len FROM p UNION ALL SELECT * FROM c),
s AS (SELECT DISTINCT song_id, upper(replace(title, 'ß', 'ss')) AS title, CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS len FROM song_catalog)
SELECT song_id, count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'ThumbsUp') AS thumbs_up,
       count(*) FILTER (page = 'ThumbsDown') AS thumbs_down, count(*) FILTER (page = 'AddToPlaylist') AS playlist_adds,
       count(*) FILTER (page = 'ThumbsUp') / nullif(count(*) FILTER (page IN ('ThumbsUp', 'ThumbsDown')), 0) AS approval
FROM r JOIN s ON upper(replace(r.song, 'ß', 'ss')) = s.title AND r.len = s.len GROUP BY song_id
