-- artists with several spellings of their name
SELECT artist_id, CAST(count(DISTINCT artist_name) AS BIGINT) AS variants,
       list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)) AS names,
       CAST(count(*) AS BIGINT) AS records
FROM song_catalog GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2
