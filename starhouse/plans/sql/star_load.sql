-- row counts of the five star tables after one load
WITH plays AS (SELECT * FROM activity_log WHERE page = 'NextSong')
SELECT 'users' AS table_name, (SELECT count(DISTINCT userId) FROM plays) AS row_count
UNION ALL SELECT 'artists', (SELECT count(DISTINCT artist_id) FROM song_catalog)
UNION ALL SELECT 'time', (SELECT count(DISTINCT ts) FROM activity_log)
UNION ALL SELECT 'songs', (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year,
                                  CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) FROM song_catalog))
UNION ALL SELECT 'songplays', (SELECT count(*) FROM plays a JOIN song_catalog s
             ON upper(replace(a.song, 'ß', 'ss')) = upper(replace(s.title, 'ß', 'ss'))
            AND CAST(CAST(a.length AS VARCHAR) AS DECIMAL(18,5)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,5)))
