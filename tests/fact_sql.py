"""DuckDB SQL of jobs whose rows are fixed apart from their ids."""

# Rows of the songplays fact without their ids, in DuckDB SQL over the input tables.
SONGPLAY_ROWS_SQL = """
SELECT make_timestamp(a.ts * 1000) AS start_time, CAST(NULLIF(a.userId, '') AS INTEGER) AS user_id, a.level,
       s.song_id, s.artist_id, CAST(a.sessionId AS INTEGER) AS session_id, a.location, a.userAgent AS user_agent
FROM activity_log a JOIN song_catalog s
  ON upper(replace(a.song, 'ß', 'ss')) = upper(replace(s.title, 'ß', 'ss'))
 AND CAST(CAST(a.length AS VARCHAR) AS DECIMAL(18,5)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,5))
WHERE a.page = 'NextSong'
"""


# Enriched songplays rows without their ids, in DuckDB SQL over the input tables.
ENRICHED_ROWS_SQL = """
WITH fact AS (
  SELECT a.ts, CAST(NULLIF(a.userId, '') AS INTEGER) AS user_id, a.level, s.song_id, s.artist_id
  FROM activity_log a JOIN song_catalog s
    ON upper(replace(a.song, 'ß', 'ss')) = upper(replace(s.title, 'ß', 'ss'))
   AND CAST(CAST(a.length AS VARCHAR) AS DECIMAL(18,5)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,5))
  WHERE a.page = 'NextSong'),
users AS (
  SELECT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName, lastName, level FROM activity_log
  WHERE page = 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY CAST(NULLIF(userId, '') AS INTEGER)
                             ORDER BY ts DESC, firstName DESC NULLS LAST, lastName DESC NULLS LAST,
                                      gender DESC NULLS LAST, level DESC NULLS LAST) = 1),
artists AS (
  SELECT artist_id, artist_name FROM song_catalog
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY year IS NULL DESC, year DESC,
          artist_name DESC NULLS LAST, artist_location DESC NULLS LAST,
          CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(18,5)) DESC NULLS LAST,
          CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(18,5)) DESC NULLS LAST) = 1)
SELECT make_timestamp(f.ts * 1000) AS start_time, f.user_id, f.level, f.song_id, f.artist_id,
       u.firstName AS first_name, u.lastName AS last_name, u.level AS user_level, a.artist_name,
       CAST(hour(make_timestamp(f.ts * 1000)) AS INTEGER) AS hour,
       CAST(dayofweek(make_timestamp(f.ts * 1000)) AS INTEGER) AS weekday,
       CAST(weekofyear(make_timestamp(f.ts * 1000)) AS INTEGER) AS week
FROM fact f LEFT JOIN users u USING (user_id) LEFT JOIN artists a USING (artist_id)
"""
