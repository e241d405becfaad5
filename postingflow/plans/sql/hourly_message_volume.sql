SELECT topic, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes, count(DISTINCT kafka_partition) AS partitions
FROM feed_messages GROUP BY ALL
