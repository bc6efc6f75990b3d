-- Requested tickers of successful runs without a usable landed quote.
WITH landed AS (
    SELECT DISTINCT run_id, ticker FROM (SELECT r.asset_type AS type, q.run_id, q.line_no, r.requested_at,
               CASE WHEN regexp_full_match(q.bar_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(q.bar_time, '%Y-%m-%d %H:%M:%S')
                    WHEN regexp_full_match(q.bar_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_strptime(q.bar_time, '%Y-%m-%d') END AS "timestamp",
               CASE WHEN r.asset_type = 'index' THEN i.country END AS country, i.name, q.ticker, q.close AS price
        FROM quote_rows q
        JOIN fetch_runs r ON r.run_id = q.run_id AND r.http_status = 200
        JOIN instruments i ON i.ticker = q.ticker AND i.type = r.asset_type
        WHERE q.close IS NOT NULL AND NOT isnan(q.close)) WHERE "timestamp" IS NOT NULL
), requested AS (
    SELECT DISTINCT run_id, asset_type, requested_at, unnest(requested_tickers) AS ticker FROM fetch_runs WHERE http_status = 200
)
SELECT r.run_id, r.asset_type, r.requested_at, r.ticker FROM requested r
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.run_id = r.run_id AND l.ticker = r.ticker)
