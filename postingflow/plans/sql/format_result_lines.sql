SELECT '(' || degree || ',' || CAST(count(*) AS VARCHAR) || ')' AS value FROM postings GROUP BY degree
