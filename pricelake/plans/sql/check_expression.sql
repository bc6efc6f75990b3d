-- Instruments where "type = 'commodity' OR country IS NOT NULL" is false.
SELECT ticker, type, country, name FROM instruments WHERE NOT (type = 'commodity' OR country IS NOT NULL)
