-- Monthly returns of the indices of each country, with the best and the worst.
WITH closes AS (
    SELECT ticker, date_trunc('month', "timestamp")::DATE AS month, max({'t': "timestamp", 'p': price}).p AS close
    FROM index_prices WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY ALL
), moved AS (
    SELECT ticker, month, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY month), 0) - 1 AS r FROM closes
), named AS (
    SELECT coalesce(i.country, 'unknown') AS country, m.* FROM moved m LEFT JOIN instruments i USING (ticker) WHERE r IS NOT NULL
)
SELECT country, month, count(*) AS indices, avg(r) AS mean_return,
       min({'k': -r, 't': ticker}).t AS best_ticker, max(r) AS best_return,
       min({'k': r, 't': ticker}).t AS worst_ticker, min(r) AS worst_return
FROM named GROUP BY country, month
