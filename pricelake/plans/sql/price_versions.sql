-- Runs of equal closes of each bar in the order of the downloads, with the time each was the latest known.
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
), known AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (PARTITION BY type, ticker, "timestamp", requested_at ORDER BY run_id DESC, line_no DESC) = 1
), changed AS (
    SELECT * FROM known
    QUALIFY lag(price) OVER (PARTITION BY type, ticker, "timestamp" ORDER BY requested_at) IS DISTINCT FROM price
)
SELECT type, ticker, "timestamp", row_number() OVER w AS version, price, requested_at AS valid_from, lead(requested_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY type, ticker, "timestamp" ORDER BY requested_at)
