-- each listener's most played artist (ties to the smallest id)
WITH pairs AS (
  SELECT CAST(NULLIF(a.userId, '') AS INTEGER) AS uid, s.artist_id FROM activity_log a JOIN song_catalog s
    ON upper(replace(a.song, 'ß', 'ss')) = upper(replace(s.title, 'ß', 'ss'))
   AND CAST(CAST(a.length AS VARCHAR) AS DECIMAL(18,5)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,5))
  WHERE a.page = 'NextSong'),
c AS (SELECT uid, artist_id, count(*) AS plays FROM pairs WHERE uid IS NOT NULL GROUP BY ALL)
SELECT uid AS user_id, artist_id, CAST(plays AS BIGINT) AS plays, plays / sum(plays) OVER (PARTITION BY uid) AS share
FROM c QUALIFY row_number() OVER (PARTITION BY uid ORDER BY plays DESC, artist_id) = 1
