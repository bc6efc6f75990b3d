-- The exchange list's descriptive columns as (field_name, value) text rows.
SELECT exchange_code, field_name, value FROM (
    SELECT exchange_code, 'exchange_name' AS field_name, exchange_name AS value, 1 AS o FROM exchanges
    UNION ALL SELECT exchange_code, 'city', city, 2 FROM exchanges
    UNION ALL SELECT exchange_code, 'country', country, 3 FROM exchanges
    UNION ALL SELECT exchange_code, 'latitude', CAST(latitude AS VARCHAR), 4 FROM exchanges
    UNION ALL SELECT exchange_code, 'longitude', CAST(longitude AS VARCHAR), 5 FROM exchanges
)
