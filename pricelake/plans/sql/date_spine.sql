-- Calendar days of the stored index history, end excluded.
WITH b AS (SELECT min(CAST("timestamp" AS DATE)) AS lo, max(CAST("timestamp" AS DATE)) AS hi FROM index_prices)
SELECT CAST(d AS DATE) AS date_day FROM b, generate_series(b.lo, b.hi - INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
