-- logged-out visitor traffic per day
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT sessionId) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE page = 'SubmitRegistration') AS BIGINT) AS registrations
FROM activity_log WHERE (userId IS NULL OR userId = '') AND auth = 'Logged Out' GROUP BY ALL
