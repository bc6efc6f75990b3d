-- Overlapping, inverted or NULL-bounded name periods per stored ticker.
WITH p AS (
    SELECT ticker, name, "timestamp" FROM index_prices
    UNION ALL SELECT ticker, name, "timestamp" FROM commodity_prices
), ranges AS (
    SELECT ticker, name, min("timestamp") AS lower_bound, max("timestamp") AS upper_bound FROM p GROUP BY ticker, name
), w AS (
    SELECT *, lead(lower_bound) OVER o AS next_lower_bound, row_number() OVER o = count(*) OVER (PARTITION BY ticker) AS is_last
    FROM ranges
    WINDOW o AS (PARTITION BY ticker ORDER BY lower_bound NULLS LAST, upper_bound NULLS LAST, name NULLS LAST)
)
SELECT ticker, name, lower_bound, upper_bound, next_lower_bound FROM w
WHERE lower_bound IS NULL OR upper_bound IS NULL OR lower_bound >= upper_bound
   OR (NOT is_last AND coalesce(upper_bound > next_lower_bound, false))
