SELECT CAST(2 - grouping(area) - grouping(degree) AS INTEGER) AS level, area, degree, count(*) AS postings,
       avg(salary_min) AS avg_min, avg(salary_max) AS avg_max
FROM salaried WHERE NOT rejected GROUP BY ROLLUP (area, degree)
