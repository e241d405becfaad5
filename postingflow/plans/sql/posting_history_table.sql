SELECT url_key, CAST(version AS INTEGER) AS version, fields.*, valid_from,
       lead(valid_from) OVER (PARTITION BY url_key ORDER BY version) AS valid_to, crawls
FROM (
  SELECT url_key, version, arg_min(fields, crawl) AS fields, min(crawl.ts) AS valid_from, count(*) AS crawls
  FROM (
    SELECT *, sum(CASE WHEN before IS NULL OR fields IS DISTINCT FROM before THEN 1 ELSE 0 END)
                OVER (PARTITION BY url_key ORDER BY crawl ROWS UNBOUNDED PRECEDING) AS version
    FROM (
      SELECT *, lag(fields) OVER (PARTITION BY url_key ORDER BY crawl) AS before
      FROM (
        SELECT url_key, {'ts': ts, 'source': 1, 'part': kafka_partition, 'place': kafka_offset, 'msg': msg_id} AS crawl,
               {'job_name': job_name, 'company_name': company_name, 'degree': degree, 'company_size': company_size,
                'area': area, 'job_type': job_type, 'salary': salary, 'exp': exp} AS fields
        FROM url_keyed WHERE url_key IS NOT NULL
        UNION ALL
        SELECT url, {'ts': first_seen, 'source': 0, 'part': 0, 'place': 0, 'msg': 0},
               {'job_name': job_name, 'company_name': company_name, 'degree': degree, 'company_size': company_size,
                'area': area, 'job_type': job_type, 'salary': salary, 'exp': exp}
        FROM posting_current
      )
    )
  )
  GROUP BY url_key, version
)
