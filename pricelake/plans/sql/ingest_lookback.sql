-- Ingest window per stored table (as_of = latest request date, no backfill).
WITH a AS (SELECT max(CAST(requested_at AS DATE)) AS as_of FROM fetch_runs),
c AS (SELECT 'index' AS asset_type, count(*) AS stored_rows FROM index_prices
      UNION ALL SELECT 'commodity', count(*) FROM commodity_prices)
SELECT asset_type, stored_rows, CAST(CASE WHEN stored_rows = 0 THEN 90 ELSE 3 END AS INTEGER) AS lookback_days,
       CAST(as_of - CAST(CASE WHEN stored_rows = 0 THEN 90 ELSE 3 END AS INTEGER) AS DATE) AS window_start, as_of AS window_end
FROM c, a
