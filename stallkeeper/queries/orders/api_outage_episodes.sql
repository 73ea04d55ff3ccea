WITH numbered AS (
    SELECT *, count(*) FILTER (is_success) OVER by_time AS successes, lead(called_at) OVER by_time AS next_at
    FROM api_calls
    WHERE called_at IS NOT NULL
    WINDOW by_time AS (PARTITION BY service ORDER BY called_at, call_id)
)
SELECT first(call_id ORDER BY called_at, call_id) AS first_call_id, service, min(called_at) AS started_at,
    max(called_at) AS ended_at, count(*) AS failed_calls, count(DISTINCT related_id) AS orders,
    last(next_at ORDER BY called_at, call_id) AS recovered_at
FROM numbered
WHERE NOT is_success
GROUP BY service, successes
HAVING count(*) >= 3
