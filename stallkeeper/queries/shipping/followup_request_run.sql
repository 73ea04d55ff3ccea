WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
granted AS (
    SELECT * FROM (
        SELECT *, related_id AS order_id FROM api_calls
        QUALIFY row_number() OVER (PARTITION BY related_id, endpoint ORDER BY call_id) = 1
    )
    WHERE is_success
),
polled AS (
    SELECT g.order_id, c.call_id, c.called_at,
        row_number() OVER (PARTITION BY g.order_id ORDER BY c.call_id) AS attempt,
        c.call_id > g.call_id AND c.is_success AND (TRY_CAST(c.response_body AS JSON) ->> 'order_state')
            IN ('WAITING_DEBIT_PAYMENT', 'SHIPPING', 'CANCELLED') AS decides
    FROM granted g JOIN api_calls c ON c.related_id = g.order_id
    WHERE g.endpoint = 'AcceptOrder'
        AND (c.call_id = g.call_id OR c.endpoint = 'GetOrderStatus' AND c.call_id > g.call_id)
    QUALIFY attempt = count(*) OVER (PARTITION BY g.order_id)
        AND count(*) FILTER (decides) OVER (PARTITION BY g.order_id) = 0
)
SELECT order_id, 'GetOrderStatus' AS endpoint, 'GET' AS method, '/orders/' || order_id AS path,
    CAST(attempt AS INTEGER) AS attempt, call_id AS after_call_id, called_at + INTERVAL 60 SECOND AS not_before
FROM polled JOIN shop_orders USING (order_id) JOIN current USING (order_id)
WHERE status = 'pending_acceptance' AND attempt <= 3
UNION
SELECT order_id, 'MarkAsShipped', 'PUT', '/orders/' || order_id || '/ship', 1, call_id, called_at
FROM granted g JOIN shipments USING (order_id) JOIN current USING (order_id)
WHERE current.status = 'label_created' AND endpoint = 'UpdateTracking' AND NOT EXISTS (
    SELECT 1 FROM api_calls m WHERE m.endpoint = 'MarkAsShipped' AND m.related_id = g.order_id AND m.call_id > g.call_id
)
