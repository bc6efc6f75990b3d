-- Groups of tickers connected by return correlations of at least 0.9 over at least 30 common days.
WITH RECURSIVE filled AS (
    SELECT segment, ticker, "timestamp", last_value(CASE WHEN isnan(price) THEN NULL ELSE price END IGNORE NULLS) OVER (
               PARTITION BY segment, ticker ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM universe_closes
), returns AS (
    SELECT segment, ticker, "timestamp",
           f / nullif(lag(f) OVER (PARTITION BY segment, ticker ORDER BY "timestamp"), 0) - 1 AS r
    FROM filled
), tickers AS (
    SELECT DISTINCT segment, ticker FROM universe_closes
), common AS (
    SELECT a.segment, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_common,
           CASE WHEN count(*) >= 2 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
    FROM returns a JOIN returns b ON a.segment = b.segment AND a."timestamp" = b."timestamp" AND a.r IS NOT NULL AND b.r IS NOT NULL
    GROUP BY ALL
), reached AS (
    SELECT segment, ticker, ticker AS other FROM tickers
    UNION
    SELECT segment, r.ticker, c.ticker_b FROM reached r JOIN common c USING (segment)
    WHERE c.ticker_a = r.other AND c.n_common >= 30 AND c.correlation >= 0.9
), grouped AS (
    SELECT segment, ticker, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
)
SELECT segment, ticker, group_id, group_size FROM grouped
