SELECT degree, CAST(n AS BIGINT) AS n, '(' || degree || ',' || CAST(n AS VARCHAR) || ')' AS line
FROM (SELECT degree, unnest(generate_series(1, count(*))) AS n FROM postings GROUP BY degree)
