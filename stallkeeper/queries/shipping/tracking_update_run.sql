WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
updates AS (
    SELECT * FROM api_calls
    WHERE endpoint = 'UpdateTracking'
    QUALIFY row_number() OVER (PARTITION BY related_id ORDER BY call_id) = 1
),
tracking AS (
    SELECT *, if(is_success, 'shipped', 'tracking_failed') AS outcome
    FROM (
        SELECT * FROM updates WHERE NOT is_success
        UNION ALL
        SELECT m.* FROM updates u JOIN api_calls m ON m.related_id = u.related_id AND m.call_id > u.call_id
        WHERE u.is_success AND m.endpoint = 'MarkAsShipped'
        QUALIFY row_number() OVER (PARTITION BY m.related_id ORDER BY m.call_id) = 1
    )
)
SELECT shipment_id, order_id, tracking_pin, coalesce(outcome, 'pending') AS outcome,
    CASE WHEN NOT is_success THEN endpoint END AS failed_step,
    CASE WHEN NOT is_success THEN coalesce(status_code, 500) END AS status_code
FROM shipments JOIN current USING (order_id) LEFT JOIN tracking ON related_id = order_id
WHERE current.status = 'label_created'
