SELECT company_size, count(*) AS postings, count(*) FILTER (WHERE NOT rejected) AS accepted,
       avg(salary_min) FILTER (WHERE NOT rejected) AS avg_min, avg(salary_max) FILTER (WHERE NOT rejected) AS avg_max
FROM salaried GROUP BY company_size
