-- adverts shown per day and level against plays
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level,
       CAST(count(*) FILTER (WHERE page = 'Advert') AS BIGINT) AS adverts,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       CAST(count(DISTINCT NULLIF(userId, '')) FILTER (WHERE page = 'Advert') AS BIGINT) AS listeners_with_adverts,
       CASE WHEN count(*) FILTER (WHERE page = 'NextSong') > 0
            THEN 100.0 * count(*) FILTER (WHERE page = 'Advert') / count(*) FILTER (WHERE page = 'NextSong') END
         AS adverts_per_100_plays
FROM activity_log GROUP BY ALL
HAVING count(*) FILTER (WHERE page = 'Advert') > 0 OR count(*) FILTER (WHERE page = 'NextSong') > 0
