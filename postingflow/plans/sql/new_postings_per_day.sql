SELECT CAST(timezone('UTC', first_ts) AS DATE) AS day, count(*) AS new_postings FROM (
  SELECT url_key, min(ts) AS first_ts FROM url_keyed WHERE url_key IS NOT NULL GROUP BY url_key)
WHERE url_key NOT IN (SELECT url FROM posting_current) GROUP BY ALL
