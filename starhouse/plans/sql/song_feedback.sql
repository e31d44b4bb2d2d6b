-- thumbs and playlist events credited to the latest earlier play of the same session
WITH d AS (SELECT DISTINCT * FROM activity_log),
e AS (SELECT sessionId, ts, itemInSession, page, upper(replace(song, 'ß', 'ss')) AS title,
             upper(replace(artist, 'ß', 'ss')) AS artist_key,
             page = 'NextSong' AND song IS NOT NULL AS is_play
      FROM d WHERE page IN ('NextSong', 'ThumbsUp', 'ThumbsDown', 'AddToPlaylist')),
c AS (SELECT *, last(CASE WHEN is_play THEN {'t': title, 'a': artist_key} END IGNORE NULLS)
                  OVER (PARTITION BY sessionId ORDER BY ts, itemInSession, page, title NULLS FIRST, artist_key NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lp
      FROM e),
plays AS (SELECT title, artist_key, count(*) AS plays FROM e WHERE is_play GROUP BY ALL),
fb AS (SELECT lp.t AS title, lp.a AS artist_key,
              count(*) FILTER (WHERE page = 'ThumbsUp') AS thumbs_up,
              count(*) FILTER (WHERE page = 'ThumbsDown') AS thumbs_down,
              count(*) FILTER (WHERE page = 'AddToPlaylist') AS playlist_adds
       FROM c WHERE page <> 'NextSong' AND lp.t IS NOT NULL GROUP BY ALL)
SELECT coalesce(p.title, f.title) AS title, coalesce(p.artist_key, f.artist_key) AS artist,
       CAST(coalesce(plays, 0) AS BIGINT) AS plays, CAST(coalesce(thumbs_up, 0) AS BIGINT) AS thumbs_up,
       CAST(coalesce(thumbs_down, 0) AS BIGINT) AS thumbs_down, CAST(coalesce(playlist_adds, 0) AS BIGINT) AS playlist_adds,
       CASE WHEN coalesce(thumbs_up, 0) + coalesce(thumbs_down, 0) > 0
            THEN coalesce(thumbs_up, 0) / (coalesce(thumbs_up, 0) + coalesce(thumbs_down, 0)) END AS approval
FROM plays p FULL JOIN fb f ON p.title IS NOT DISTINCT FROM f.title AND p.artist_key IS NOT DISTINCT FROM f.artist_key
