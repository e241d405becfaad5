lines AS (
  SELECT msg_id, kafka_partition, kafka_offset, ts, decode(value) AS line
  FROM feed_messages
  WHERE topic = 'test' AND value IS NOT NULL
),
parts AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM lines
),
postings AS (
  SELECT msg_id, kafka_partition, kafka_offset, ts,
         p[1] AS job_name, p[2] AS company_name, p[3] AS degree, p[4] AS company_size, p[5] AS area,
         p[6] AS job_type, p[7] AS salary, p[8] AS exp, p[9] AS time, p[10] AS url
  FROM parts WHERE len(p) >= 10
),
salary_parts AS (
  SELECT *, string_split(regexp_replace(salary, '-+$', ''), '-') AS sp FROM postings
),
salary_shape AS (
  SELECT *,
         (len(sp) = 2 AND right(sp[1], 1) IN ('千', '万') AND right(sp[2], 1) IN ('千', '万')) AS shape_ok,
         regexp_replace(left(sp[1], length(sp[1]) - 1), '^\s+|\s+$', '', 'g') AS n1,
         regexp_replace(left(sp[2], length(sp[2]) - 1), '^\s+|\s+$', '', 'g') AS n2
  FROM salary_parts
),
salary_checked AS (
  SELECT *,
         (NOT shape_ok OR (regexp_full_match(n1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                          AND regexp_full_match(n2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))) AS readable
  FROM salary_shape
),
salaried AS (
  SELECT msg_id, kafka_partition, kafka_offset, ts, job_name, company_name, degree, company_size, area,
         job_type, salary, exp, time, url,
         CASE WHEN shape_ok THEN CAST(n1 AS DOUBLE) * CASE right(sp[1], 1) WHEN '千' THEN 1000.0 ELSE 10000.0 END
              ELSE -1.0 END AS salary_min,
         CASE WHEN shape_ok THEN CAST(n2 AS DOUBLE) * CASE right(sp[2], 1) WHEN '千' THEN 1000.0 ELSE 10000.0 END
              ELSE -1.0 END AS salary_max,
         NOT shape_ok AS rejected
  FROM salary_checked WHERE readable
),
keyed AS (
  SELECT *, regexp_replace(split_part(url, '?', 1), '^\s+|\s+$', '', 'g') AS url_key0 FROM postings
),
url_keyed AS (
  SELECT * EXCLUDE (url_key0),
         CASE WHEN starts_with(url_key0, 'http://') OR starts_with(url_key0, 'https://') THEN url_key0 END AS url_key
  FROM keyed
)
