-- Denied HTTP statuses that occur among fetch runs.
SELECT http_status, count(*) AS n_records FROM fetch_runs WHERE http_status IN (429, 500, 503) GROUP BY http_status
