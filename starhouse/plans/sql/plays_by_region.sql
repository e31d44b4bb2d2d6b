-- plays and listeners by region of the listener's location
SELECT trim(string_split(location, ', ')[-1]) AS region,
       CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT NULLIF(userId, '')) AS BIGINT) AS listeners
FROM activity_log WHERE page = 'NextSong' GROUP BY ALL
