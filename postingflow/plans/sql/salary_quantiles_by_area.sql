SELECT area, count(*) AS n,
       quantile_disc(salary_min, 0.5) AS p50_min, quantile_disc(salary_min, 0.9) AS p90_min,
       quantile_disc(salary_max, 0.5) AS p50_max, quantile_disc(salary_max, 0.9) AS p90_max
FROM salaried WHERE NOT rejected GROUP BY area
