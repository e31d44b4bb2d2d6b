-- songs: distinct catalog tuples, duration narrowed after de-duplication
SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) AS duration
FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
             CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS duration
      FROM song_catalog)
