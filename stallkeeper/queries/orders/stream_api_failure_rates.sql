SELECT to_timestamp((epoch_us(called_at) // 900000000 - back) * 900) AS window_start, service, count(*) AS calls,
    count(*) FILTER (NOT is_success) AS failed, failed / calls AS failure_rate,
    failed >= 3 AND failed > calls / 2 AS alert
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM api_calls WHERE called_at IS NOT NULL)
GROUP BY window_start, service
