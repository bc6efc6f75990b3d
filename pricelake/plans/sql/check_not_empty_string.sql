-- Exchange city and country values that are empty after trimming.
SELECT exchange_code, 'city' AS column_name, city AS value FROM exchanges WHERE trim(city) = ''
UNION ALL
SELECT exchange_code, 'country' AS column_name, country AS value FROM exchanges WHERE trim(country) = ''
