SELECT area, count(*) AS postings, count(*) FILTER (WHERE rejected) AS rejected,
       avg(salary_min) FILTER (WHERE NOT rejected) AS avg_min, avg(salary_max) FILTER (WHERE NOT rejected) AS avg_max
FROM salaried GROUP BY area
