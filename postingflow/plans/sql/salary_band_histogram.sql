SELECT CAST(floor(salary_min / 5000) * 5000 AS BIGINT) AS band_low, count(*) AS postings, avg(salary_max) AS avg_max
FROM salaried WHERE NOT rejected GROUP BY ALL
