SELECT day, area, count(*) AS open_postings, count(*) FILTER (day = first) AS appeared
FROM (
  SELECT area, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT area, CAST(timezone('UTC', first_seen) AS DATE) AS first, CAST(timezone('UTC', last_seen) AS DATE) AS last
        FROM (SELECT coalesce(c.url, l.url_key) AS url,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.job_name ELSE c.job_name END AS job_name,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.company_name ELSE c.company_name END AS company_name,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.degree ELSE c.degree END AS degree,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.company_size ELSE c.company_size END AS company_size,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.area ELSE c.area END AS area,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.job_type ELSE c.job_type END AS job_type,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.salary ELSE c.salary END AS salary,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.exp ELSE c.exp END AS exp,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.time ELSE c.post_time END AS post_time,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.salary_min ELSE c.salary_min END AS salary_min,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.salary_max ELSE c.salary_max END AS salary_max,
       CASE WHEN c.url IS NULL THEN l.first_ts ELSE c.first_seen END AS first_seen,
       CASE WHEN c.url IS NULL OR l.last_ts > c.last_seen THEN l.last_ts ELSE c.last_seen END AS last_seen
FROM posting_current c FULL OUTER JOIN (
  SELECT url_key,
         arg_max_null(job_name, (ts, kafka_partition, kafka_offset)) AS job_name,
         arg_max_null(company_name, (ts, kafka_partition, kafka_offset)) AS company_name,
         arg_max_null(degree, (ts, kafka_partition, kafka_offset)) AS degree,
         arg_max_null(company_size, (ts, kafka_partition, kafka_offset)) AS company_size,
         arg_max_null(area, (ts, kafka_partition, kafka_offset)) AS area,
         arg_max_null(job_type, (ts, kafka_partition, kafka_offset)) AS job_type,
         arg_max_null(salary, (ts, kafka_partition, kafka_offset)) AS salary,
         arg_max_null(exp, (ts, kafka_partition, kafka_offset)) AS exp,
         arg_max_null(time, (ts, kafka_partition, kafka_offset)) AS time,
         arg_max_null(salary_min, (ts, kafka_partition, kafka_offset)) AS salary_min,
         arg_max_null(salary_max, (ts, kafka_partition, kafka_offset)) AS salary_max,
         max(ts) AS last_ts, min(ts) AS first_ts
  FROM (SELECT s.*, k.url_key FROM salaried s JOIN url_keyed k USING (msg_id)) WHERE url_key IS NOT NULL GROUP BY url_key
) l ON c.url = l.url_key))
)
GROUP BY day, area
