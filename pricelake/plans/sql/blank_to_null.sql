-- Empty strings to NULL in the exchange list.
SELECT nullif(exchange_code, '') AS exchange_code, nullif(exchange_name, '') AS exchange_name, nullif(city, '') AS city,
       nullif(country, '') AS country, latitude, longitude, opened_on
FROM exchanges
