-- daily error and redirect shares of requests
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS BIGINT) AS redirects,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate
FROM activity_log GROUP BY ALL
