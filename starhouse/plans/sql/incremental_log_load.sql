-- incremental load after stops and restarts: each accepted line once: the accepted ones with file and line number
WITH l AS (
  SELECT src_file, line_no, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
  FROM log_lines WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''),
v AS (
  SELECT src_file, line_no, line,
         json_extract_string(line, '$."artist"') AS t_artist,
         json_extract_string(line, '$."auth"') AS t_auth,
         json_extract_string(line, '$."firstName"') AS t_firstName,
         json_extract_string(line, '$."gender"') AS t_gender,
         json_extract_string(line, '$."itemInSession"') AS t_itemInSession,
         json_extract_string(line, '$."lastName"') AS t_lastName,
         json_extract_string(line, '$."length"') AS t_length,
         json_extract_string(line, '$."level"') AS t_level,
         json_extract_string(line, '$."location"') AS t_location,
         json_extract_string(line, '$."method"') AS t_method,
         json_extract_string(line, '$."page"') AS t_page,
         json_extract_string(line, '$."registration"') AS t_registration,
         json_extract_string(line, '$."sessionId"') AS t_sessionId,
         json_extract_string(line, '$."song"') AS t_song,
         json_extract_string(line, '$."status"') AS t_status,
         json_extract_string(line, '$."ts"') AS t_ts,
         json_extract_string(line, '$."userAgent"') AS t_userAgent,
         json_extract_string(line, '$."userId"') AS t_userId
  FROM l WHERE is_obj),
j AS (
  SELECT src_file, line_no, line,
         CASE WHEN NULLIF(t_ts, '') IS NULL THEN 'missing_ts'
              WHEN (NULLIF(t_itemInSession, '') IS NOT NULL AND TRY_CAST(NULLIF(t_itemInSession, '') AS INTEGER) IS NULL) OR (NULLIF(t_length, '') IS NOT NULL AND TRY_CAST(NULLIF(t_length, '') AS DECIMAL(18,5)) IS NULL) OR (NULLIF(t_registration, '') IS NOT NULL AND make_timestamp(TRY_CAST(TRY_CAST(NULLIF(t_registration, '') AS DECIMAL(38,6)) AS BIGINT) * 1000) IS NULL) OR (NULLIF(t_sessionId, '') IS NOT NULL AND TRY_CAST(NULLIF(t_sessionId, '') AS INTEGER) IS NULL) OR (NULLIF(t_status, '') IS NOT NULL AND TRY_CAST(NULLIF(t_status, '') AS INTEGER) IS NULL) OR (NULLIF(t_ts, '') IS NOT NULL AND make_timestamp(TRY_CAST(TRY_CAST(NULLIF(t_ts, '') AS DECIMAL(38,6)) AS BIGINT) * 1000) IS NULL) OR (NULLIF(t_userId, '') IS NOT NULL AND TRY_CAST(NULLIF(t_userId, '') AS INTEGER) IS NULL) THEN 'bad_value'
              WHEN coalesce(strlen(t_artist) > 256, false) OR coalesce(strlen(t_auth) > 256, false) OR coalesce(strlen(t_firstName) > 256, false) OR coalesce(strlen(t_gender) > 256, false) OR coalesce(strlen(t_lastName) > 256, false) OR coalesce(strlen(t_level) > 256, false) OR coalesce(strlen(t_location) > 256, false) OR coalesce(strlen(t_method) > 256, false) OR coalesce(strlen(t_page) > 256, false) OR coalesce(strlen(t_song) > 256, false) OR coalesce(strlen(t_userAgent) > 256, false) THEN 'too_long' END AS reason,
       t_artist AS artist,
       t_auth AS auth,
       t_firstName AS firstName,
       t_gender AS gender,
       TRY_CAST(NULLIF(t_itemInSession, '') AS INTEGER) AS itemInSession,
       t_lastName AS lastName,
       TRY_CAST(NULLIF(t_length, '') AS DECIMAL(18,5)) AS length,
       t_level AS level,
       t_location AS location,
       t_method AS method,
       t_page AS page,
       make_timestamp(TRY_CAST(TRY_CAST(NULLIF(t_registration, '') AS DECIMAL(38,6)) AS BIGINT) * 1000) AS registration,
       TRY_CAST(NULLIF(t_sessionId, '') AS INTEGER) AS sessionId,
       t_song AS song,
       TRY_CAST(NULLIF(t_status, '') AS INTEGER) AS status,
       make_timestamp(TRY_CAST(TRY_CAST(NULLIF(t_ts, '') AS DECIMAL(38,6)) AS BIGINT) * 1000) AS ts,
       t_userAgent AS userAgent,
       TRY_CAST(NULLIF(t_userId, '') AS INTEGER) AS userId
  FROM v
  UNION ALL
  SELECT src_file, line_no, line, 'not_json' AS reason, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM l WHERE NOT is_obj)
SELECT src_file, line_no, artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId FROM j WHERE reason IS NULL
