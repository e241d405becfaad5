SELECT area, count(*) AS n FROM postings GROUP BY area
