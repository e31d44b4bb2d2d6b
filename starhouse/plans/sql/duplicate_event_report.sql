-- groups of identical app events
SELECT sessionId, itemInSession, ts, page, userId, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM activity_log GROUP BY ALL) WHERE copies >= 2
