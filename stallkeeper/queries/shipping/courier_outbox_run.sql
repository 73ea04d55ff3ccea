WITH followed AS (
    SELECT * FROM {courier_update_followup}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY outcome <> 'shipped', shipment_id) = 1
),
needed AS (
    SELECT order_id, if(outcome = 'label_created', 'ShipWithTracking', 'ProcessShipment') AS endpoint,
        outcome = 'label_failed' AS is_retry
    FROM {courier_label_run}
    WHERE outcome IN ('pending', 'label_failed', 'label_created')
    UNION ALL
    SELECT order_id, 'ShipWithTracking', outcome = 'update_failed' FROM followed WHERE outcome <> 'shipped'
),
tried AS (
    SELECT related_id AS order_id, endpoint, true AS is_retry, count(*) AS tries,
        arg_max_null(called_at + INTERVAL 30 MINUTE, call_id) AS not_before
    FROM api_calls
    GROUP BY related_id, endpoint
)
SELECT order_id, endpoint, coalesce(tries, 0) + 1 AS attempt, not_before
FROM needed LEFT JOIN tried USING (order_id, endpoint, is_retry)
