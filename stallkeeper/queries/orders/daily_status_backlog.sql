WITH days AS (
    SELECT unnest(generate_series(DATE '2024-12-31', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day
),
held AS (
    SELECT day, order_id, last(status ORDER BY changed_at, history_id) AS status
    FROM days JOIN order_status_history ON (changed_at AT TIME ZONE 'UTC')::DATE <= day
    GROUP BY day, order_id
),
compared AS (
    SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY day) AS day_before FROM held
)
SELECT day, status, count(*) AS orders, count(*) FILTER (status IS DISTINCT FROM day_before) AS entered
FROM compared
WHERE day >= DATE '2025-01-01'
GROUP BY day, status
