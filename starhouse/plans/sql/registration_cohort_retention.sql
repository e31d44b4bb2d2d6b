-- registration-month cohorts and their playing listeners per month
WITH e AS (SELECT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid, ts, registration, page FROM activity_log),
first AS (SELECT uid, arg_min({'reg': registration}, (ts, registration IS NOT NULL, registration)).reg AS reg FROM e WHERE uid IS NOT NULL GROUP BY uid),
c AS (SELECT uid, strftime(make_timestamp(CAST(CAST(reg AS DECIMAL(38,6)) AS BIGINT) * 1000), '%Y-%m') AS cohort_month
      FROM first WHERE reg IS NOT NULL),
a AS (SELECT DISTINCT uid, strftime(make_timestamp(ts * 1000), '%Y-%m') AS activity_month
      FROM e WHERE page = 'NextSong' AND uid IS NOT NULL),
j AS (SELECT * FROM a JOIN c USING (uid)),
size AS (SELECT cohort_month, count(DISTINCT uid) AS cohort_size FROM j GROUP BY cohort_month)
SELECT cohort_month, activity_month, CAST(count(*) AS BIGINT) AS listeners, CAST(cohort_size AS BIGINT) AS cohort_size,
       count(*) / cohort_size AS retention
FROM j JOIN size USING (cohort_month) GROUP BY cohort_month, activity_month, cohort_size
