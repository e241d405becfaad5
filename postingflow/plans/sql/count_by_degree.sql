SELECT degree, count(*) AS n FROM postings GROUP BY degree
