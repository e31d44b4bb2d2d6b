-- artists: attributes of each artist's record with the highest year (NULL year highest)
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(lat AS DECIMAL(18,0)) AS latitude, CAST(lon AS DECIMAL(18,0)) AS longitude
FROM (
  SELECT *, CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(18,5)) AS lat,
         CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(18,5)) AS lon
  FROM song_catalog)
QUALIFY row_number() OVER (PARTITION BY artist_id
                           ORDER BY year IS NULL DESC, year DESC, artist_name DESC NULLS LAST,
                                    artist_location DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
