-- Host of each fetch run's request URL.
SELECT run_id,
       split_part(split_part(replace(replace(replace(request_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS url_host
FROM fetch_runs
