-- matched plays per artist and month with rollup levels
WITH pairs AS (
  SELECT a.ts, a.userId, s.artist_id FROM activity_log a JOIN song_catalog s
    ON upper(replace(a.song, 'ß', 'ss')) = upper(replace(s.title, 'ß', 'ss'))
   AND CAST(CAST(a.length AS VARCHAR) AS DECIMAL(18,5)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,5))
  WHERE a.page = 'NextSong'),
p AS (SELECT artist_id, CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
             CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, CAST(NULLIF(userId, '') AS INTEGER) AS uid
      FROM pairs)
SELECT artist_id, year, month,
       CAST(CASE grouping(artist_id, year, month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT uid) AS BIGINT) AS listeners
FROM p GROUP BY ROLLUP (artist_id, year, month)
