-- every played catalog song ranked within its month
WITH pairs AS (
  SELECT a.ts, s.song_id FROM activity_log a JOIN song_catalog s
    ON upper(replace(a.song, 'ß', 'ss')) = upper(replace(s.title, 'ß', 'ss'))
   AND CAST(CAST(a.length AS VARCHAR) AS DECIMAL(18,5)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,5))
  WHERE a.page = 'NextSong'),
agg AS (SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
               CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, song_id, count(*) AS plays
        FROM pairs GROUP BY ALL)
SELECT year, month, song_id, CAST(plays AS BIGINT) AS plays,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY plays DESC) AS INTEGER) AS rank
FROM agg
