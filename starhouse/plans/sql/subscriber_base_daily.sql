WITH log AS (
    SELECT TRY_CAST(userId AS INT) AS uid, CAST(make_timestamp(ts * 1000) AS DATE) AS day, ts, page = 'CancelConfirm' AS cancelled, level
    FROM activity_log WHERE TRY_CAST(userId AS INT) IS NOT NULL),
days AS (SELECT DISTINCT day FROM log),
newest AS (
    SELECT d.day, CASE WHEN cancelled THEN 'cancelled' ELSE level END AS status
    FROM days d JOIN log l ON l.day <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, uid ORDER BY ts DESC, cancelled DESC, level DESC) = 1)
SELECT day, status, count(*) AS listeners FROM newest GROUP BY ALL
