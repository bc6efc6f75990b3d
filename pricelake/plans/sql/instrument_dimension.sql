-- The instrument dimension.
SELECT type, country, name, ticker FROM instruments
