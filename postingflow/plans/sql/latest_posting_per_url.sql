SELECT url_key,
       arg_max_null(job_name, (ts, kafka_partition, kafka_offset)) AS job_name,
       arg_max_null(company_name, (ts, kafka_partition, kafka_offset)) AS company_name,
       arg_max_null(degree, (ts, kafka_partition, kafka_offset)) AS degree,
       arg_max_null(area, (ts, kafka_partition, kafka_offset)) AS area,
       arg_max_null(salary, (ts, kafka_partition, kafka_offset)) AS salary,
       arg_max_null(salary_min, (ts, kafka_partition, kafka_offset)) AS salary_min,
       arg_max_null(salary_max, (ts, kafka_partition, kafka_offset)) AS salary_max,
       max(ts) AS last_ts, min(ts) AS first_ts, count(*) AS crawls
FROM (SELECT s.*, k.url_key FROM salaried s JOIN url_keyed k USING (msg_id)) WHERE url_key IS NOT NULL GROUP BY url_key
