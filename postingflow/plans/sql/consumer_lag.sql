SELECT c.group_id, c.topic, c.kafka_partition, c.committed, c.last_commit_ts,
       CAST(coalesce(e.log_end, 0) AS BIGINT) AS log_end, CAST(coalesce(e.log_end, 0) AS BIGINT) - c.committed AS lag
FROM (SELECT group_id, topic, kafka_partition,
             arg_max(committed_offset, (commit_ts, commit_id)) AS committed, max(commit_ts) AS last_commit_ts
      FROM consumer_commits GROUP BY ALL) c
LEFT JOIN (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS log_end FROM feed_messages GROUP BY ALL) e
USING (topic, kafka_partition)
