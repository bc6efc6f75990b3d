-- Per fetch run: landed, usable and dropped rows by first failing rule; requested vs landed tickers.
WITH c AS (
    SELECT q.run_id, q.ticker,
           q.close IS NULL OR isnan(q.close) AS no_close,
           NOT (regexp_full_match(coalesce(q.bar_time, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND try_strptime(q.bar_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
           AND NOT (regexp_full_match(coalesce(q.bar_time, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_strptime(q.bar_time, '%Y-%m-%d') IS NOT NULL) AS bad_time,
           i.ticker IS NULL AS unknown,
           r.http_status
    FROM quote_rows q
    LEFT JOIN fetch_runs r ON r.run_id = q.run_id
    LEFT JOIN instruments i ON i.ticker = q.ticker AND i.type = r.asset_type
), u AS (
    SELECT *, NOT no_close AND NOT bad_time AND NOT unknown AND coalesce(http_status = 200, false) AS usable FROM c
), per_run AS (
    SELECT run_id, count(*) AS landed_rows, count(*) FILTER (WHERE usable) AS usable_rows,
           count(*) FILTER (WHERE no_close) AS dropped_no_close,
           count(*) FILTER (WHERE NOT no_close AND bad_time) AS dropped_bad_bar_time,
           count(*) FILTER (WHERE NOT no_close AND NOT bad_time AND unknown) AS dropped_unknown_ticker,
           count(DISTINCT ticker) FILTER (WHERE usable) AS landed_tickers
    FROM u GROUP BY run_id
), req AS (
    SELECT DISTINCT run_id, unnest(requested_tickers) AS ticker FROM fetch_runs
), missing AS (
    SELECT run_id, count(*) AS missing_tickers FROM req
    WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.usable AND u.run_id = req.run_id AND u.ticker = req.ticker)
    GROUP BY run_id
)
SELECT r.run_id, r.asset_type, r.requested_at, r.http_status,
       CAST(len(list_distinct(r.requested_tickers)) AS BIGINT) AS requested_tickers,
       coalesce(p.landed_rows, 0) AS landed_rows, coalesce(p.usable_rows, 0) AS usable_rows,
       coalesce(p.dropped_no_close, 0) AS dropped_no_close, coalesce(p.dropped_bad_bar_time, 0) AS dropped_bad_bar_time,
       coalesce(p.dropped_unknown_ticker, 0) AS dropped_unknown_ticker, coalesce(p.landed_tickers, 0) AS landed_tickers,
       coalesce(m.missing_tickers, 0) AS missing_tickers
FROM fetch_runs r LEFT JOIN per_run p ON p.run_id = r.run_id LEFT JOIN missing m ON m.run_id = r.run_id
