-- Topics whose row count changes when identical rows are kept once.
WITH a AS (SELECT topic, count(*) AS count_a FROM tick_messages GROUP BY topic),
     b AS (SELECT topic, count(*) AS count_b FROM (SELECT DISTINCT * FROM tick_messages) GROUP BY topic)
SELECT a.topic, count_a, count_b, abs(count_a - count_b) AS difference
FROM a JOIN b ON a.topic = b.topic WHERE count_a <> count_b
