-- plays and listeners by device platform
SELECT CASE WHEN userAgent IS NULL THEN 'unknown' WHEN contains(userAgent, 'iPhone') THEN 'iPhone'
            WHEN contains(userAgent, 'iPad') THEN 'iPad' WHEN contains(userAgent, 'Android') THEN 'Android'
            WHEN contains(userAgent, 'Windows') THEN 'Windows' WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
            WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'other' END AS platform,
       CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT NULLIF(userId, '')) AS BIGINT) AS listeners
FROM activity_log WHERE page = 'NextSong' GROUP BY ALL
