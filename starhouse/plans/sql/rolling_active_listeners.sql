-- per day with a playing listener: distinct ones of that day and of the 7 and 30 days that end with it
WITH p AS (SELECT DISTINCT CAST(make_timestamp(ts * 1000) AS DATE) AS day, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid
           FROM activity_log WHERE page = 'NextSong'),
     q AS (SELECT * FROM p WHERE uid IS NOT NULL)
SELECT d.day, count(DISTINCT uid) FILTER (WHERE q.day = d.day) AS players,
       count(DISTINCT uid) FILTER (WHERE q.day > d.day - 7) AS players_7d, count(DISTINCT uid) AS players_30d
FROM (SELECT DISTINCT day FROM q) d JOIN q ON q.day <= d.day AND q.day > d.day - 30
GROUP BY d.day
