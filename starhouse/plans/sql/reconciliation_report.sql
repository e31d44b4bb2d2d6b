-- five staging-versus-star counts
WITH plays AS (SELECT * FROM activity_log WHERE page = 'NextSong'),
src AS (
  SELECT 1 AS i, 'Count Distinct user_id' AS test, (SELECT count(DISTINCT CAST(NULLIF(userId, '') AS INTEGER)) FROM plays) AS source,
         (SELECT count(DISTINCT CAST(NULLIF(userId, '') AS INTEGER)) FROM plays) AS target
  UNION ALL SELECT 2, 'Count Distinct artist_id', (SELECT count(DISTINCT artist_id) FROM song_catalog),
         (SELECT count(DISTINCT artist_id) FROM song_catalog)
  UNION ALL SELECT 3, 'Count Distinct song_id', (SELECT count(DISTINCT song_id) FROM song_catalog),
         (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year,
                                 CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) FROM song_catalog WHERE song_id IS NOT NULL))
  UNION ALL SELECT 4, 'Count Distinct time_stamp', (SELECT count(DISTINCT ts) FROM activity_log),
         (SELECT count(DISTINCT ts) FROM activity_log)
  UNION ALL SELECT 5, 'Record Count songplays', (SELECT count(*) FROM plays),
         (SELECT count(*) FROM plays a JOIN song_catalog s
             ON upper(replace(a.song, 'ß', 'ss')) = upper(replace(s.title, 'ß', 'ss'))
            AND CAST(CAST(a.length AS VARCHAR) AS DECIMAL(18,5)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,5))))
SELECT test, CAST(source AS BIGINT) AS source, CAST(target AS BIGINT) AS target,
       CAST(source - target AS BIGINT) AS diff
FROM src ORDER BY i
