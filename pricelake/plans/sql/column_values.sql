-- The 25 most frequent tick-topic message keys.
WITH c AS (SELECT msg_key AS value, count(*) AS n_records FROM tick_messages WHERE topic = 'market.ticks' GROUP BY msg_key)
SELECT value, n_records, CAST(row_number() OVER (ORDER BY n_records DESC, value ASC NULLS LAST) AS INTEGER) AS position
FROM c ORDER BY n_records DESC, value ASC NULLS LAST LIMIT 25
