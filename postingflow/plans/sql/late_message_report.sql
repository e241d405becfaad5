SELECT topic, kafka_partition, kafka_offset, ts, epoch_us(prev_max) - epoch_us(ts) AS lateness_us FROM (
  SELECT *, max(ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM feed_messages)
WHERE ts < prev_max
