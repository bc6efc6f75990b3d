-- One row when commodity_prices does not hold strictly fewer rows than index_prices.
WITH c AS (SELECT (SELECT count(*) FROM commodity_prices) AS count_model, (SELECT count(*) FROM index_prices) AS count_compare)
SELECT count_model, count_compare,
       CASE WHEN count_model = count_compare THEN 1 ELSE count_model - count_compare END AS failures
FROM c WHERE count_model >= count_compare
