-- (run_id, ticker, bar_time) tuples repeated in quote_rows; NULLs group together.
SELECT run_id, ticker, bar_time, count(*) AS n_records FROM quote_rows GROUP BY run_id, ticker, bar_time HAVING count(*) > 1
