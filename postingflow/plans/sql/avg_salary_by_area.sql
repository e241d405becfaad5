SELECT area, avg(salary_min) AS avg_min, avg(salary_max) AS avg_max FROM salaried GROUP BY area
