-- Instrument columns except currency and exchange code, prefixed.
SELECT ticker AS dim_ticker, type AS dim_type, country AS dim_country, name AS dim_name FROM instruments
