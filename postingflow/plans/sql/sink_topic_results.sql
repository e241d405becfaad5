SELECT 'output' AS topic, CAST(NULL AS BLOB) AS msg_key,
       '(' || area || ',' || CAST(avg(salary_min) AS VARCHAR) || ',' || CAST(avg(salary_max) AS VARCHAR) || ')' AS value
FROM salaried GROUP BY time_bucket(INTERVAL 5 SECOND, ts), area
