WITH sound AS (
    SELECT order_id FROM (SELECT order_id, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders)
    WHERE json_array_length(doc -> 'order_lines') > 0 AND json_type(doc -> '$.customer.shipping_address') = 'OBJECT'
),
calls AS (
    SELECT related_id AS order_id, endpoint, call_id, is_success,
        row_number() OVER (PARTITION BY related_id, endpoint ORDER BY call_id) AS number
    FROM api_calls
),
steps AS (
    SELECT order_id, outcome, 'AcceptOrder' AS opening, 1 AS openings, 'GetOrderStatus' AS sequel, polls_used AS sequels
    FROM {order_acceptance_run}
    UNION
    SELECT order_id, outcome, 'CreateShipment', attempts, 'CreateShipment', 0 FROM {postal_label_run}
    UNION
    SELECT order_id, outcome, 'UpdateTracking', 1, 'MarkAsShipped', 1 FROM {tracking_update_run}
),
opened AS (
    SELECT * FROM steps JOIN calls USING (order_id) WHERE endpoint = opening AND number <= openings
),
requests AS (
    SELECT order_id, endpoint, call_id FROM opened
    UNION ALL
    SELECT order_id, later.endpoint, later.call_id
    FROM opened JOIN calls later USING (order_id)
    WHERE opened.is_success AND later.endpoint = sequel AND later.call_id > opened.call_id
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY later.call_id) <= sequels
    UNION ALL
    SELECT order_id, if(order_id IN (SELECT order_id FROM opened), sequel, opening), NULL
    FROM steps WHERE outcome = 'pending'
)
SELECT order_id, endpoint,
    row_number() OVER (PARTITION BY order_id, endpoint ORDER BY call_id NULLS LAST)::INT AS attempt,
    CASE
        WHEN call_id IS NOT NULL THEN 'answered'
        WHEN endpoint = 'CreateShipment' AND order_id NOT IN (SELECT order_id FROM sound) THEN 'blocked'
        ELSE 'open'
    END AS state,
    call_id
FROM requests
