-- Landed runs where fewer than 99% of rows carry a close.
SELECT run_id, count(close) / count(*) AS not_null_proportion
FROM quote_rows GROUP BY run_id
HAVING count(close) / count(*) < 0.99 OR count(close) / count(*) > 1
