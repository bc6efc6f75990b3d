-- Landed closes that differ from the stored price of the same key.
WITH landed AS (
    SELECT * FROM (SELECT r.asset_type AS type, q.run_id, q.line_no, r.requested_at,
               CASE WHEN regexp_full_match(q.bar_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(q.bar_time, '%Y-%m-%d %H:%M:%S')
                    WHEN regexp_full_match(q.bar_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_strptime(q.bar_time, '%Y-%m-%d') END AS "timestamp",
               CASE WHEN r.asset_type = 'index' THEN i.country END AS country, i.name, q.ticker, q.close AS price
        FROM quote_rows q
        JOIN fetch_runs r ON r.run_id = q.run_id AND r.http_status = 200
        JOIN instruments i ON i.ticker = q.ticker AND i.type = r.asset_type
        WHERE q.close IS NOT NULL AND NOT isnan(q.close)) WHERE "timestamp" IS NOT NULL
), stored AS (
    SELECT type, "timestamp", ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS stored_price FROM (SELECT 'index' AS type, "timestamp", country, name, ticker, price FROM index_prices
        UNION ALL SELECT 'commodity' AS type, "timestamp", NULL AS country, name, ticker, price FROM commodity_prices)
)
SELECT l.type, l.ticker, l."timestamp", l.run_id, l.line_no, s.stored_price, l.price AS landed_price,
       (l.price - s.stored_price) / nullif(s.stored_price, 0) AS rel_change
FROM landed l JOIN stored s ON s.type = l.type AND s."timestamp" = l."timestamp" AND s.ticker = l.ticker
WHERE s.stored_price IS NULL OR s.stored_price <> l.price
