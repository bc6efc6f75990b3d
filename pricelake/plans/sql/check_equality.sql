-- Exchange codes present on one side only (exchanges vs instruments).
SELECT 'a_minus_b' AS side, exchange_code FROM (SELECT exchange_code FROM exchanges EXCEPT SELECT exchange_code FROM instruments)
UNION ALL
SELECT 'b_minus_a' AS side, exchange_code FROM (SELECT exchange_code FROM instruments EXCEPT SELECT exchange_code FROM exchanges)
