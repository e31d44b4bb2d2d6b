-- song ids whose records disagree
WITH c AS (SELECT song_id, title, artist_id, year, CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS duration
           FROM song_catalog),
t AS (SELECT song_id, title, artist_id, year, duration, count(*) AS n FROM c GROUP BY ALL)
SELECT song_id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS records,
       CAST(count(DISTINCT duration) AS BIGINT) AS durations, CAST(count(DISTINCT year) AS BIGINT) AS years
FROM t GROUP BY song_id HAVING count(*) >= 2
