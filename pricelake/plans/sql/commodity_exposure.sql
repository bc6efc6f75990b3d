-- Correlation and beta of each country's mean index return with each commodity's return.
WITH bars AS (
    SELECT 'index' AS type, ticker, "timestamp", CASE WHEN isnan(price) THEN NULL ELSE price END AS close FROM index_prices
    UNION ALL
    SELECT 'commodity', ticker, "timestamp", CASE WHEN isnan(price) THEN NULL ELSE price END FROM commodity_prices
), filled AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY type, ticker ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS f
    FROM bars
), moved AS (
    SELECT type, ticker, CAST("timestamp" AS DATE) AS day,
           f / nullif(lag(f) OVER (PARTITION BY type, ticker ORDER BY "timestamp"), 0) - 1 AS r
    FROM filled
), countries AS (
    SELECT i.country, m.day, avg(r) AS y FROM moved m JOIN instruments i USING (ticker)
    WHERE m.type = 'index' AND r IS NOT NULL AND i.country IS NOT NULL GROUP BY ALL
), commodities AS (
    SELECT ticker AS commodity, day, avg(r) AS x FROM moved WHERE type = 'commodity' AND r IS NOT NULL GROUP BY ALL
)
SELECT c.country, k.commodity, count(y) AS common_days,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN covar_pop(y, x) / var_pop(x) END AS beta
FROM (SELECT DISTINCT country FROM countries) c CROSS JOIN (SELECT DISTINCT commodity FROM commodities) k
LEFT JOIN (SELECT * FROM countries JOIN commodities USING (day)) b ON b.country = c.country AND b.commodity = k.commodity
GROUP BY c.country, k.commodity
