-- per column: rows, NULLs, empty strings and distinct values
WITH cells AS (
  SELECT c.pos, c.column_name, c.is_text, c.v FROM activity_log, LATERAL (VALUES
    (0, 'artist', true, artist), (1, 'auth', true, auth), (2, 'firstName', true, firstName),
    (3, 'gender', true, gender), (4, 'itemInSession', false, CAST(itemInSession AS VARCHAR)),
    (5, 'lastName', true, lastName), (6, 'length', false, CAST(length AS VARCHAR)),
    (7, 'level', true, level), (8, 'location', true, location), (9, 'method', true, method),
    (10, 'page', true, page), (11, 'registration', false, CAST(registration AS VARCHAR)),
    (12, 'sessionId', false, CAST(sessionId AS VARCHAR)), (13, 'song', true, song),
    (14, 'status', false, CAST(status AS VARCHAR)), (15, 'ts', false, CAST(ts AS VARCHAR)),
    (16, 'userAgent', true, userAgent), (17, 'userId', true, userId)) AS c(pos, column_name, is_text, v))
SELECT column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE is_text AND v = '') AS BIGINT) AS empties,
       CAST(count(DISTINCT v) AS BIGINT) AS distinct_values
FROM cells GROUP BY pos, column_name ORDER BY pos
