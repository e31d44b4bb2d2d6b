-- text values over their warehouse width (256 bytes; gender of plays 1 byte)
WITH a AS (
  SELECT 'activity_log' AS table_name, c.column_name, 256 AS limit_bytes, strlen(c.v) AS w
  FROM activity_log, LATERAL (VALUES ('artist', artist), ('auth', auth), ('firstName', firstName),
        ('gender', gender), ('lastName', lastName), ('level', level), ('location', location),
        ('method', method), ('page', page), ('song', song), ('userAgent', userAgent), ('userId', userId))
        AS c(column_name, v)
  UNION ALL
  SELECT 'activity_log', 'gender', 1, CASE WHEN page = 'NextSong' THEN strlen(gender) END FROM activity_log
  UNION ALL
  SELECT 'song_catalog', c.column_name, 256, strlen(c.v)
  FROM song_catalog, LATERAL (VALUES ('artist_id', artist_id), ('artist_location', artist_location),
        ('artist_name', artist_name), ('song_id', song_id), ('title', title)) AS c(column_name, v))
SELECT table_name, column_name, CAST(limit_bytes AS INTEGER) AS limit_bytes,
       CAST(count(*) FILTER (WHERE w > limit_bytes) AS BIGINT) AS violations, CAST(max(w) AS INTEGER) AS max_bytes
FROM a GROUP BY ALL HAVING count(*) FILTER (WHERE w > limit_bytes) > 0
