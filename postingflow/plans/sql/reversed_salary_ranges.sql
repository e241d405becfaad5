SELECT area, count(*) AS accepted, count(*) FILTER (WHERE salary_min > salary_max) AS reversed,
       count(*) FILTER (WHERE salary_min = salary_max) AS equal
FROM salaried WHERE NOT rejected GROUP BY area
