-- users: attributes of each listener's newest play (ties: greatest attributes)
SELECT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
       gender, level
FROM activity_log
WHERE page = 'NextSong'
QUALIFY row_number() OVER (PARTITION BY CAST(NULLIF(userId, '') AS INTEGER)
                           ORDER BY ts DESC, firstName DESC NULLS LAST, lastName DESC NULLS LAST,
                                    gender DESC NULLS LAST, level DESC NULLS LAST) = 1
