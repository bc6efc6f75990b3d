-- Per fetch run: landed rows per landed ticker.
WITH q AS (SELECT run_id, count(*) AS landed_rows, count(DISTINCT ticker) AS landed_tickers FROM quote_rows GROUP BY run_id)
SELECT r.run_id, coalesce(q.landed_rows, 0) AS landed_rows, coalesce(q.landed_tickers, 0) AS landed_tickers,
       coalesce(q.landed_rows, 0)::DOUBLE / nullif(coalesce(q.landed_tickers, 0), 0) AS rows_per_ticker
FROM fetch_runs r LEFT JOIN q ON q.run_id = r.run_id
