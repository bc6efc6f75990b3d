-- Instruments per country with a count column per asset type.
SELECT country, count(*) FILTER (WHERE type = 'index') AS index_count,
       count(*) FILTER (WHERE type = 'commodity') AS commodity_count
FROM instruments GROUP BY country
