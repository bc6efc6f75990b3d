-- Path of each fetch run's request URL, without leading slash or query string.
WITH s AS (SELECT run_id, replace(replace(request_url, 'http://', ''), 'https://', '') AS rest FROM fetch_runs)
SELECT run_id,
       split_part(CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/') + 1)
                       WHEN strpos(rest, '?') > 0 THEN ''
                       ELSE rest END, '?', 1) AS url_path
FROM s
