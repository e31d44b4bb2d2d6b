-- every distinct app event once
SELECT DISTINCT * FROM activity_log
