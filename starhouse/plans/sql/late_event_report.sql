-- per event day: lines, lines landing over an hour late, and the worst delay in seconds
WITH l AS (SELECT arrived, line FROM log_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
t AS (SELECT arrived, TRY_CAST(TRY_CAST(json_extract_string(line, '$."ts"') AS DECIMAL(38,6)) AS BIGINT) AS ms FROM l),
d AS (SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS event_day,
             (epoch_us(arrived) - ms * 1000) / 1000000.0 AS delay FROM t WHERE ms IS NOT NULL)
SELECT event_day, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_events,
       CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM d GROUP BY event_day
