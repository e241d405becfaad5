SELECT company_name, job_name, count(DISTINCT url_key) AS urls, count(*) AS messages
FROM url_keyed WHERE url_key IS NOT NULL GROUP BY ALL HAVING count(DISTINCT url_key) >= 2
