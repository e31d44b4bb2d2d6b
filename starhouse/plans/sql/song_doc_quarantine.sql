-- song documents that cannot be loaded, with the first rule they break
WITH l AS (
  SELECT src_file, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
  FROM song_docs WHERE regexp_replace(body, '^\s+|\s+$', '', 'g') <> ''),
v AS (
  SELECT src_file, body,
         json_extract_string(body, '$."artist_id"') AS t_artist_id,
         json_extract_string(body, '$."artist_latitude"') AS t_artist_latitude,
         json_extract_string(body, '$."artist_location"') AS t_artist_location,
         json_extract_string(body, '$."artist_longitude"') AS t_artist_longitude,
         json_extract_string(body, '$."artist_name"') AS t_artist_name,
         json_extract_string(body, '$."duration"') AS t_duration,
         json_extract_string(body, '$."num_songs"') AS t_num_songs,
         json_extract_string(body, '$."song_id"') AS t_song_id,
         json_extract_string(body, '$."title"') AS t_title,
         json_extract_string(body, '$."year"') AS t_year
  FROM l WHERE is_obj),
j AS (
  SELECT src_file, body,
         CASE WHEN t_song_id IS NULL THEN 'missing_song_id'
              WHEN (NULLIF(t_artist_latitude, '') IS NOT NULL AND TRY_CAST(NULLIF(t_artist_latitude, '') AS DECIMAL(18,5)) IS NULL) OR (NULLIF(t_artist_longitude, '') IS NOT NULL AND TRY_CAST(NULLIF(t_artist_longitude, '') AS DECIMAL(18,5)) IS NULL) OR (NULLIF(t_duration, '') IS NOT NULL AND TRY_CAST(NULLIF(t_duration, '') AS DECIMAL(18,5)) IS NULL) OR (NULLIF(t_num_songs, '') IS NOT NULL AND TRY_CAST(NULLIF(t_num_songs, '') AS INTEGER) IS NULL) OR (NULLIF(t_year, '') IS NOT NULL AND TRY_CAST(NULLIF(t_year, '') AS INTEGER) IS NULL) THEN 'bad_value'
              WHEN coalesce(strlen(t_artist_id) > 256, false) OR coalesce(strlen(t_artist_location) > 256, false) OR coalesce(strlen(t_artist_name) > 256, false) OR coalesce(strlen(t_song_id) > 256, false) OR coalesce(strlen(t_title) > 256, false) THEN 'too_long' END AS reason,
       t_artist_id AS artist_id,
       TRY_CAST(NULLIF(t_artist_latitude, '') AS DECIMAL(18,5)) AS artist_latitude,
       t_artist_location AS artist_location,
       TRY_CAST(NULLIF(t_artist_longitude, '') AS DECIMAL(18,5)) AS artist_longitude,
       t_artist_name AS artist_name,
       TRY_CAST(NULLIF(t_duration, '') AS DECIMAL(18,5)) AS duration,
       TRY_CAST(NULLIF(t_num_songs, '') AS INTEGER) AS num_songs,
       t_song_id AS song_id,
       t_title AS title,
       TRY_CAST(NULLIF(t_year, '') AS INTEGER) AS year
  FROM v
  UNION ALL
  SELECT src_file, body, 'not_json' AS reason, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM l WHERE NOT is_obj)
SELECT src_file, reason, body FROM j WHERE reason IS NOT NULL
