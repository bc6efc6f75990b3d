-- Landed tickers without any non-null close.
SELECT ticker, count(*) AS n_rows FROM quote_rows GROUP BY ticker HAVING count(close) = 0
