-- 1..n, n the number of instruments.
SELECT generate_series AS generated_number FROM generate_series(1, (SELECT count(*) FROM instruments))
