-- Offsets that do not follow the previous offset by one within a topic partition.
WITH o AS (
    SELECT topic, kafka_partition, msg_offset,
           lag(msg_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY msg_offset) AS previous_offset
    FROM tick_messages
)
SELECT topic, kafka_partition, msg_offset, previous_offset FROM o
WHERE previous_offset IS NOT NULL AND msg_offset <> previous_offset + 1
