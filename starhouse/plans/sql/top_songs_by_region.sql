-- the five most played catalog songs per listener region (ties to the smaller song id)
WITH pairs AS (
  SELECT trim(string_split(a.location, ', ')[-1]) AS region, s.song_id FROM activity_log a JOIN song_catalog s
    ON upper(replace(a.song, 'ß', 'ss')) = upper(replace(s.title, 'ß', 'ss'))
   AND CAST(CAST(a.length AS VARCHAR) AS DECIMAL(18,5)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,5))
  WHERE a.page = 'NextSong'),
c AS (SELECT region, song_id, count(*) AS plays FROM pairs GROUP BY ALL)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY plays DESC, song_id) AS INTEGER) AS rank,
       song_id, CAST(plays AS BIGINT) AS plays
FROM c QUALIFY row_number() OVER (PARTITION BY region ORDER BY plays DESC, song_id) <= 5
