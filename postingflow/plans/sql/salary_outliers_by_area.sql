SELECT msg_id, area, url, salary_min, salary_max, min_outlier, max_outlier
FROM (
  SELECT *, salary_min < a1 - 3 * (a3 - a1) OR salary_min > a3 + 3 * (a3 - a1) AS min_outlier,
         salary_max < b1 - 3 * (b3 - b1) OR salary_max > b3 + 3 * (b3 - b1) AS max_outlier
  FROM salaried JOIN (
    SELECT area, quantile_disc(salary_min, 0.25) AS a1, quantile_disc(salary_min, 0.75) AS a3,
           quantile_disc(salary_max, 0.25) AS b1, quantile_disc(salary_max, 0.75) AS b3
    FROM salaried WHERE NOT rejected GROUP BY area) USING (area)
  WHERE NOT rejected
)
WHERE min_outlier OR max_outlier
