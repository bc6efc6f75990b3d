-- Rows, missing and distinct values of every column of the tick tables.
SELECT 'tick_messages' AS table_name, 'topic' AS column_name, count(*) AS row_count, count(*) - count(topic) AS null_count, count(DISTINCT topic) AS distinct_count FROM tick_messages
UNION ALL
SELECT 'tick_messages' AS table_name, 'kafka_partition' AS column_name, count(*) AS row_count, count(*) - count(kafka_partition) AS null_count, count(DISTINCT kafka_partition) AS distinct_count FROM tick_messages
UNION ALL
SELECT 'tick_messages' AS table_name, 'msg_offset' AS column_name, count(*) AS row_count, count(*) - count(msg_offset) AS null_count, count(DISTINCT msg_offset) AS distinct_count FROM tick_messages
UNION ALL
SELECT 'tick_messages' AS table_name, 'msg_key' AS column_name, count(*) AS row_count, count(*) - count(msg_key) AS null_count, count(DISTINCT msg_key) AS distinct_count FROM tick_messages
UNION ALL
SELECT 'tick_messages' AS table_name, 'payload' AS column_name, count(*) AS row_count, count(*) - count(payload) AS null_count, count(DISTINCT payload) AS distinct_count FROM tick_messages
UNION ALL
SELECT 'tick_messages' AS table_name, 'arrival_ts' AS column_name, count(*) AS row_count, count(*) - count(arrival_ts) AS null_count, count(DISTINCT arrival_ts) AS distinct_count FROM tick_messages
UNION ALL
SELECT 'tick_landings' AS table_name, 'landing_id' AS column_name, count(*) AS row_count, count(*) - count(landing_id) AS null_count, count(DISTINCT landing_id) AS distinct_count FROM tick_landings
UNION ALL
SELECT 'tick_landings' AS table_name, 'landed_at' AS column_name, count(*) AS row_count, count(*) - count(landed_at) AS null_count, count(DISTINCT landed_at) AS distinct_count FROM tick_landings
