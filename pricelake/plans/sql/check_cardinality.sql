-- Tick-topic (msg_key, count) pairs that change when identical rows are kept once.
WITH t AS (SELECT * FROM tick_messages WHERE topic = 'market.ticks'),
     a AS (SELECT msg_key, count(*) AS n_records FROM t GROUP BY msg_key),
     b AS (SELECT msg_key, count(*) AS n_records FROM (SELECT DISTINCT * FROM t) GROUP BY msg_key)
SELECT 'a_minus_b' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
