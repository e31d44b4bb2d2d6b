-- the 20 most played catalog songs by matched plays
WITH pairs AS (
  SELECT a.*, s.song_id, s.artist_id FROM activity_log a JOIN song_catalog s
    ON upper(replace(a.song, 'ß', 'ss')) = upper(replace(s.title, 'ß', 'ss'))
   AND CAST(CAST(a.length AS VARCHAR) AS DECIMAL(18,5)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,5))
  WHERE a.page = 'NextSong'),
agg AS (SELECT song_id, count(*) AS plays, count(DISTINCT CAST(NULLIF(userId, '') AS INTEGER)) AS listeners
        FROM pairs GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id,
       CAST(plays AS BIGINT) AS plays, CAST(listeners AS BIGINT) AS listeners
FROM agg ORDER BY plays DESC, song_id LIMIT 20
