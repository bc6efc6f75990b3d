-- The range and medium query parameters of each request URL (substring match).
SELECT run_id,
       CASE WHEN strpos(request_url, 'range=') > 0
            THEN nullif(split_part(substr(request_url, strpos(request_url, 'range=') + 6), '&', 1), '') END AS range_value,
       CASE WHEN strpos(request_url, 'medium=') > 0
            THEN nullif(split_part(substr(request_url, strpos(request_url, 'medium=') + 7), '&', 1), '') END AS medium_value
FROM fetch_runs
