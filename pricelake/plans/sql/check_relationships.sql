-- Landed rows with a close whose ticker has no instrument.
SELECT q.run_id, q.line_no, q.ticker FROM quote_rows q
WHERE q.close IS NOT NULL AND q.ticker IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM instruments i WHERE i.ticker = q.ticker)
