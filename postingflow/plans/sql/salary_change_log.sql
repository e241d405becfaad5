SELECT url_key, ts, old_salary, new_salary FROM (
  SELECT url_key, ts, salary AS new_salary,
         lag(salary) OVER (PARTITION BY url_key ORDER BY ts, kafka_partition, kafka_offset) AS old_salary
  FROM url_keyed WHERE url_key IS NOT NULL)
WHERE old_salary IS NOT NULL AND old_salary <> new_salary
