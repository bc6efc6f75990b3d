-- Instrument names used by more than one instrument.
SELECT name, count(*) AS n_records FROM instruments WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
