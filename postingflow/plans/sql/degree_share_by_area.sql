SELECT area, degree, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY area) AS share
FROM postings GROUP BY area, degree
