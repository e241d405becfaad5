SELECT time_bucket(INTERVAL 5 SECOND, ts) AS window_start, area, count(*) AS n FROM postings GROUP BY ALL
