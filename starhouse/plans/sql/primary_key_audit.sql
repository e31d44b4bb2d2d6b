-- key values repeated in a star table (only songs can repeat: conflicting records)
SELECT 'songs' AS table_name, song_id AS key_value, CAST(count(*) AS BIGINT) AS rows_with_key
FROM (SELECT DISTINCT song_id, title, artist_id, year, CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5))
      FROM song_catalog)
GROUP BY song_id HAVING count(*) > 1
