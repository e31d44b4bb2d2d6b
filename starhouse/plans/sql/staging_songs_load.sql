-- stg_songs rows: typed conversion of every song record
SELECT artist_id, CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(18,5)) AS artist_latitude, artist_location,
       CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(18,5)) AS artist_longitude, artist_name,
       CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS duration, CAST(num_songs AS INTEGER) AS num_songs,
       song_id, title, CAST(year AS INTEGER) AS year
FROM song_catalog
