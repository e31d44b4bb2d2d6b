-- plays by match outcome against the catalog
WITH rec AS (SELECT DISTINCT upper(replace(title, 'ß', 'ss')) AS tk,
                    CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS dk FROM song_catalog),
p AS (SELECT song, CAST(CAST(length AS VARCHAR) AS DECIMAL(18,5)) AS dk,
             upper(replace(song, 'ß', 'ss')) AS tk,
             upper(replace(regexp_replace(song, '^\s+|\s+$', '', 'g'), 'ß', 'ss')) AS tk_trim
      FROM activity_log WHERE page = 'NextSong'),
o AS (SELECT CASE
        WHEN song IS NULL OR dk IS NULL THEN 'unknown_title'
        WHEN EXISTS (SELECT 1 FROM rec r WHERE r.tk = p.tk AND r.dk = p.dk) THEN 'matched'
        WHEN EXISTS (SELECT 1 FROM rec r WHERE r.tk = p.tk_trim AND r.dk = p.dk) THEN 'blank_mismatch'
        WHEN EXISTS (SELECT 1 FROM rec r WHERE r.tk = p.tk) THEN 'duration_mismatch'
        ELSE 'unknown_title' END AS outcome FROM p)
SELECT outcome, CAST(count(*) AS BIGINT) AS plays, count(*) / sum(count(*)) OVER () AS share
FROM o GROUP BY outcome
