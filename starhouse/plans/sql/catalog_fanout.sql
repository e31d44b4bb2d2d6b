-- play keys held by several catalog records
WITH rec AS (SELECT upper(replace(title, 'ß', 'ss')) AS title_key,
                    CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS duration_key,
                    count(*) AS records, count(DISTINCT song_id) AS song_ids
             FROM song_catalog GROUP BY ALL HAVING count(*) >= 2),
p AS (SELECT upper(replace(song, 'ß', 'ss')) AS title_key,
             CAST(CAST(length AS VARCHAR) AS DECIMAL(18,5)) AS duration_key, count(*) AS plays
      FROM activity_log WHERE page = 'NextSong' GROUP BY ALL)
SELECT title_key, duration_key, CAST(records AS BIGINT) AS records, CAST(song_ids AS BIGINT) AS song_ids,
       CAST(plays AS BIGINT) AS plays, CAST(plays * (records - 1) AS BIGINT) AS extra_rows
FROM rec JOIN p USING (title_key, duration_key)
