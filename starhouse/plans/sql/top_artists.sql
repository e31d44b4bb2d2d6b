-- the 20 artists with most matched plays
WITH pairs AS (
  SELECT a.*, s.song_id, s.artist_id FROM activity_log a JOIN song_catalog s
    ON upper(replace(a.song, 'ß', 'ss')) = upper(replace(s.title, 'ß', 'ss'))
   AND CAST(CAST(a.length AS VARCHAR) AS DECIMAL(18,5)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,5))
  WHERE a.page = 'NextSong'),
agg AS (SELECT artist_id, count(*) AS plays, count(DISTINCT CAST(NULLIF(userId, '') AS INTEGER)) AS listeners,
               count(DISTINCT song_id) AS songs FROM pairs GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id,
       CAST(plays AS BIGINT) AS plays, CAST(listeners AS BIGINT) AS listeners, CAST(songs AS BIGINT) AS songs
FROM agg ORDER BY plays DESC, artist_id LIMIT 20
