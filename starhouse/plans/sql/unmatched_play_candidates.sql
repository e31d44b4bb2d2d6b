-- songs played that match no catalog record, with the nearest record of the same trimmed title
WITH s AS (SELECT song_id, upper(replace(title, 'ß', 'ss')) AS title, CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS len FROM song_catalog),
p AS (SELECT song, CAST(CAST(length AS VARCHAR) AS DECIMAL(18,5)) AS len, count(*) AS plays
      FROM activity_log WHERE page = 'NextSong' AND song IS NOT NULL AND length IS NOT NULL GROUP BY ALL),
m AS (SELECT *, upper(replace(song, 'ß', 'ss')) AS title FROM p
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.title = upper(replace(p.song, 'ß', 'ss')) AND s.len = p.len)),
c AS (SELECT m.song, m.len, min({'gap': abs(s.len - m.len), 'id': s.song_id}) AS best FROM m JOIN s
      ON regexp_replace(m.title, '^\s+|\s+$', '', 'g') = regexp_replace(s.title, '^\s+|\s+$', '', 'g') AND abs(s.len - m.len) <= 3 GROUP BY ALL)
SELECT m.song, m.len AS length, m.plays, best.id AS song_id, best.gap AS gap
FROM m LEFT JOIN c ON m.song = c.song AND m.len = c.len
