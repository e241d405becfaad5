SELECT m.msg_id, m.topic, m.kafka_partition, m.kafka_offset FROM feed_messages m
WHERE m.value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM feed_messages e
  WHERE e.topic = m.topic AND e.kafka_partition = m.kafka_partition AND e.value = m.value
    AND e.kafka_offset < m.kafka_offset AND abs(epoch_us(e.ts) - epoch_us(m.ts)) <= 10000000)
