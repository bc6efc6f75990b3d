-- Runs of asked weekdays without a bar, outside the scheduled ingest window.
WITH landed AS (
    SELECT r.asset_type AS type, q.ticker,
           CASE WHEN regexp_full_match(q.bar_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(q.bar_time, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(q.bar_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(q.bar_time, '%Y-%m-%d') END AS ts
    FROM quote_rows q
    JOIN fetch_runs r ON r.run_id = q.run_id AND r.http_status = 200
    JOIN instruments i ON i.ticker = q.ticker AND i.type = r.asset_type
    WHERE q.close IS NOT NULL AND NOT isnan(q.close)
), bars AS (
    SELECT type, ticker, CAST(ts AS DATE) AS day FROM landed WHERE ts IS NOT NULL
    UNION SELECT 'index', ticker, CAST("timestamp" AS DATE) FROM index_prices
    UNION SELECT 'commodity', ticker, CAST("timestamp" AS DATE) FROM commodity_prices
), calendar AS (
    SELECT type, day, row_number() OVER (PARTITION BY type ORDER BY day) AS day_no
    FROM (SELECT DISTINCT type, day FROM bars WHERE isodow(day) < 6)
), requests AS (
    SELECT DISTINCT asset_type AS type, unnest(requested_tickers) AS ticker, CAST(requested_at AS DATE) AS last_day,
           CAST(requested_at AS DATE) - CASE WHEN lookback = '90d' THEN 90 ELSE 3 END AS first_day
    FROM fetch_runs
), windows AS (
    SELECT type, last_day - CASE WHEN n = 0 THEN 90 ELSE 3 END AS first_day, last_day
    FROM (SELECT 'index' AS type, count(*) AS n FROM index_prices UNION ALL SELECT 'commodity', count(*) FROM commodity_prices),
         (SELECT max(last_day) AS last_day FROM (SELECT CAST(requested_at AS DATE) AS last_day FROM fetch_runs))
), missing AS (
    SELECT DISTINCT r.type, r.ticker, c.day, c.day_no
    FROM requests r JOIN instruments i ON i.type = r.type AND i.ticker = r.ticker
    JOIN calendar c ON c.type = r.type AND c.day BETWEEN r.first_day AND r.last_day
    JOIN windows w ON w.type = r.type AND NOT c.day BETWEEN w.first_day AND w.last_day
    WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.type = r.type AND b.ticker = r.ticker AND b.day = c.day)
), runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY type, ticker ORDER BY day) AS run FROM missing
)
SELECT type, ticker, min(day) AS from_day, max(day) AS to_day, count(*) AS missing_days FROM runs GROUP BY type, ticker, run
