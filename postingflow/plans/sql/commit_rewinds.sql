SELECT commit_id, group_id, topic, kafka_partition, commit_ts, prev_offset, committed_offset FROM (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, kafka_partition ORDER BY commit_ts, commit_id) AS prev_offset
  FROM consumer_commits)
WHERE committed_offset < prev_offset
