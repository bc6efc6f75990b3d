-- Great-circle distance between every ordered pair of located exchanges.
WITH e AS (SELECT exchange_code, radians(latitude) AS la, radians(longitude) AS lo FROM exchanges
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.exchange_code AS from_code, b.exchange_code AS to_code,
       2 * 3961 * asin(sqrt(pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2))) AS distance_mi,
       2 * 3961 * asin(sqrt(pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2))) * 1.60934 AS distance_km
FROM e a JOIN e b ON a.exchange_code <> b.exchange_code
