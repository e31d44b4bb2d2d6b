-- audience overlap of artist pairs (artists with 20+ listeners, pairs sharing 5+)
WITH pairs AS (
  SELECT DISTINCT s.artist_id, CAST(NULLIF(a.userId, '') AS INTEGER) AS uid FROM activity_log a JOIN song_catalog s
    ON upper(replace(a.song, 'ß', 'ss')) = upper(replace(s.title, 'ß', 'ss'))
   AND CAST(CAST(a.length AS VARCHAR) AS DECIMAL(18,5)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,5))
  WHERE a.page = 'NextSong'),
n AS (SELECT artist_id, count(*) AS n FROM pairs WHERE uid IS NOT NULL GROUP BY artist_id HAVING count(*) >= 20),
e AS (SELECT p.* FROM pairs p JOIN n USING (artist_id) WHERE uid IS NOT NULL),
s AS (SELECT x.artist_id AS artist_a, y.artist_id AS artist_b, count(*) AS shared
      FROM e x JOIN e y ON x.uid = y.uid AND x.artist_id < y.artist_id GROUP BY ALL HAVING count(*) >= 5)
SELECT artist_a, artist_b, CAST(shared AS BIGINT) AS shared, shared / (na.n + nb.n - shared) AS jaccard
FROM s JOIN n na ON na.artist_id = artist_a JOIN n nb ON nb.artist_id = artist_b
