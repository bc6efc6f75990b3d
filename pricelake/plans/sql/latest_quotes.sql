-- Per (ticker, bar) the close of the most recent successful run.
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
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY type, ticker, "timestamp" ORDER BY requested_at DESC, run_id DESC, line_no DESC) AS rn
    FROM landed
)
SELECT type, ticker, "timestamp", price, run_id, requested_at FROM ranked WHERE rn = 1
