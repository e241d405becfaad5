SELECT CAST(row_number() OVER (ORDER BY postings DESC, company_name) AS INTEGER) AS rank, company_name, postings, messages
FROM (SELECT company_name, count(DISTINCT url_key) AS postings, count(*) AS messages FROM url_keyed GROUP BY company_name)
ORDER BY postings DESC, company_name LIMIT 20
