SELECT m.kafka_partition, m.kafka_offset, decode(m.value) AS line
FROM feed_messages m LEFT JOIN (
  SELECT kafka_partition, arg_max(committed_offset, (commit_ts, commit_id)) AS start_offset
  FROM consumer_commits WHERE group_id = 'archive-writer' AND topic = 'test' GROUP BY kafka_partition) s
USING (kafka_partition)
WHERE m.topic = 'test' AND m.value IS NOT NULL AND m.kafka_offset >= coalesce(s.start_offset, 0)
