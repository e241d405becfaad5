SELECT CAST(timezone('UTC', ts) AS DATE) AS day, area, count(*) AS accepted, avg(salary_min) AS avg_min, avg(salary_max) AS avg_max
FROM salaried WHERE NOT rejected GROUP BY ALL
