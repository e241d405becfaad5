SELECT CAST(timezone('UTC', ts) AS DATE) AS day, area, count(*) AS messages, count(DISTINCT url_key) AS postings
FROM url_keyed GROUP BY ALL
