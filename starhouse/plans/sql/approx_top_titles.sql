-- titles with at least half a percent of all plays (exact counts)
WITH p AS (SELECT upper(replace(song, 'ß', 'ss')) AS title FROM activity_log WHERE page = 'NextSong' AND song IS NOT NULL),
c AS (SELECT title, count(*) AS n, sum(count(*)) OVER () AS total FROM p GROUP BY title)
SELECT title, CAST(n AS DOUBLE) AS plays_est, n / total AS share_est FROM c WHERE n >= 0.005 * total
