-- songplays rows without a dimension row (none after one clean load)
SELECT CAST(NULL AS BIGINT) AS songplay_id, CAST(NULL AS VARCHAR) AS key_name, CAST(NULL AS VARCHAR) AS key_value
WHERE false
