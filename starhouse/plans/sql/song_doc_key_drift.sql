-- every top-level key of song documents, its documents, JSON-null documents, and whether staging knows it
WITH o AS (SELECT src_file, body FROM song_docs WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
k AS (SELECT src_file, unnest(json_keys(body)) AS key_name, body FROM o),
t AS (SELECT src_file, key_name, json_type(body, '$."' || key_name || '"') = 'NULL' AS is_null FROM k)
SELECT key_name, CAST(count(DISTINCT src_file) AS BIGINT) AS docs,
       CAST(count(DISTINCT src_file) FILTER (WHERE is_null) AS BIGINT) AS null_docs,
       key_name IN ('artist_id', 'artist_latitude', 'artist_location', 'artist_longitude', 'artist_name',
                    'duration', 'num_songs', 'song_id', 'title', 'year') AS known
FROM t GROUP BY key_name
