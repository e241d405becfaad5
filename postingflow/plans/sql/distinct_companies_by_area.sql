SELECT area, count(DISTINCT company_name) AS companies, count(*) AS postings FROM postings GROUP BY area
