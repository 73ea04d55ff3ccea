SELECT coalesce(strftime(called_at AT TIME ZONE 'UTC', '%Y-%m-%d'), 'unknown') AS day, service, endpoint,
    count(*) AS calls, count(*) FILTER (is_success) AS succeeded, count(*) FILTER (NOT is_success) AS failed,
    count(*) FILTER (network_error) AS network_errors,
    count(*) FILTER (status_code IS NULL OR status_code >= 500) AS server_errors,
    count(DISTINCT related_id) AS orders
FROM api_calls
GROUP BY ALL
