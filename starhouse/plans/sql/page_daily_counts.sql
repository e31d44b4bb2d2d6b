-- events, listeners and logged-out rows per page and day
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, page, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT NULLIF(userId, '')) AS BIGINT) AS listeners,
       CAST(count(*) FILTER (WHERE userId IS NULL OR userId = '') AS BIGINT) AS visitors_out
FROM activity_log GROUP BY ALL
