SELECT window_start, area, avg_min, avg_max,
       '(' || area || ',' || CAST(avg_min AS VARCHAR) || ',' || CAST(avg_max AS VARCHAR) || ')' AS line
FROM (SELECT time_bucket(INTERVAL 5 SECOND, ts) AS window_start, area,
             avg(salary_min) AS avg_min, avg(salary_max) AS avg_max
      FROM salaried GROUP BY ALL)
