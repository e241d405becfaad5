SELECT company_name, postings, avg_min, CAST(rank() OVER (ORDER BY avg_min DESC) AS INTEGER) AS rank
FROM (SELECT company_name, count(*) AS postings, avg(salary_min) AS avg_min
      FROM salaried WHERE NOT rejected GROUP BY company_name HAVING count(*) >= 20)
