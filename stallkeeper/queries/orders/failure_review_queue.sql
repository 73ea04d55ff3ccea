WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
)
SELECT order_id, status, notes AS details, changed_at AS failed_at, count(call_id) AS calls,
    count(*) FILTER (NOT is_success) AS failed_calls,
    last(endpoint ORDER BY call_id) FILTER (NOT is_success) AS last_endpoint,
    last(coalesce(status_code, 500) ORDER BY call_id) FILTER (NOT is_success) AS last_status_code,
    last(response_body ORDER BY call_id) FILTER (NOT is_success) AS last_response
FROM current
LEFT JOIN api_calls ON related_id = order_id AND status = CASE
    WHEN endpoint IN ('AcceptOrder', 'GetOrderStatus') THEN 'acceptance_failed'
    WHEN endpoint = 'CreateShipment' THEN 'shipping_failed'
    WHEN endpoint IN ('UpdateTracking', 'MarkAsShipped') THEN 'tracking_failed'
END
WHERE status IN ('acceptance_failed', 'shipping_failed', 'tracking_failed')
GROUP BY order_id, status, notes, changed_at
