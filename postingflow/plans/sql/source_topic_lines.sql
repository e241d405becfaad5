SELECT msg_id, kafka_partition, kafka_offset, line FROM lines
