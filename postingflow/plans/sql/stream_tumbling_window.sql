SELECT time_bucket(INTERVAL 5 SECOND, ts) AS window_start, degree, count(*) AS n FROM postings GROUP BY ALL
