SELECT area, CAST(n AS BIGINT) AS n, '(' || area || ',' || CAST(n AS VARCHAR) || ')' AS line
FROM (SELECT area, unnest(generate_series(1, count(*))) AS n FROM postings GROUP BY area)
