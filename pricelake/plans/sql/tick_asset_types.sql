-- Decoded tick counts per sent ticker with the dimension's asset type.
-- Payloads are decoded with DuckDB's JSON functions; NaN tokens, which DuckDB rejects, are made
-- parseable first (they only ever stand for a number, which the count does not use).
WITH t AS (
    SELECT replace(payload, 'NaN', 'null') AS p FROM tick_messages WHERE topic = 'market.ticks'
), d AS (
    SELECT CASE WHEN json_type(p -> '$.ticker') = 'VARCHAR' THEN p ->> '$.ticker' END AS ticker,
           CASE WHEN json_type(p -> '$.type') = 'VARCHAR' THEN p ->> '$.type' END AS type
    FROM t WHERE json_valid(p) AND json_type(p) = 'OBJECT'
), c AS (
    SELECT ticker, count(*) AS messages, count(*) FILTER (WHERE type IS NULL) AS untyped FROM d
    WHERE ticker IS NOT NULL GROUP BY ticker
)
SELECT c.ticker, coalesce(i.type, 'unknown') AS asset_type, c.messages, c.untyped
FROM c LEFT JOIN instruments i ON i.ticker = c.ticker
