-- stg_events rows: typed conversion of every app event
SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
       CAST(CAST(length AS VARCHAR) AS DECIMAL(18,5)) AS length, level, location, method, page,
       make_timestamp(CAST(CAST(registration AS DECIMAL(38,6)) AS BIGINT) * 1000) AS registration,
       CAST(sessionId AS INTEGER) AS sessionId, song, CAST(status AS INTEGER) AS status,
       make_timestamp(ts * 1000) AS ts, userAgent, CAST(NULLIF(userId, '') AS INTEGER) AS userId
FROM activity_log
