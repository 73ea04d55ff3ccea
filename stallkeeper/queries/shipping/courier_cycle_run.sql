WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
records AS (
    SELECT file_id, landed_at, unnest(items) AS doc, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$.orders[*]' AS items FROM landed_files WHERE kind = 'orders_page')
),
awaiting AS (
    SELECT doc ->> 'order_id' AS order_id, *, count(*) OVER (PARTITION BY order_id) AS deliveries
    FROM records
    WHERE (doc ->> 'order_state') = 'SHIPPING' AND order_id <> '' AND order_id NOT IN (SELECT order_id FROM shop_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id, record_no) = 1
),
queue AS (
    SELECT * FROM (
        SELECT order_id, true AS is_new FROM awaiting
        UNION ALL
        SELECT order_id, false FROM shop_orders JOIN current USING (order_id) WHERE status = 'accepted'
    )
    WHERE order_id NOT IN (SELECT order_id FROM shipments)
),
answers AS (
    SELECT *, TRY_CAST(response_body AS JSON) AS answer,
        answer ->> '$.return.shipment.packages[0].barcode' AS barcode,
        regexp_replace(answer ->> '$.return.shipment.packages[0].label', '^\s+|\s+$', '', 'g') AS label,
        coalesce(is_success AND coalesce(answer ->> '$.return.error', '') = '' AND barcode <> '', false) AS granted,
        coalesce(granted AND label <> ''
            AND regexp_full_match(label, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'), false) AS usable
    FROM api_calls
    WHERE endpoint = 'ProcessShipment'
),
deciding AS (
    SELECT order_id, min(call_id) AS call_id, arg_min(barcode, call_id) AS pin
    FROM queue JOIN answers ON related_id = order_id
    WHERE usable
    GROUP BY order_id
),
outcomes AS (
    SELECT q.order_id, CASE
        WHEN NOT EXISTS (SELECT 1 FROM answers WHERE related_id = q.order_id) THEN 'pending'
        WHEN d.pin IS NULL THEN 'label_failed'
        WHEN EXISTS (SELECT 1 FROM shipments WHERE tracking_pin = d.pin)
            OR EXISTS (SELECT 1 FROM deciding e WHERE e.pin = d.pin AND e.call_id < d.call_id) THEN 'pin_conflict'
        ELSE coalesce((
            SELECT arg_min(if(is_success, 'shipped', 'update_failed'), c.call_id) FROM api_calls c
            WHERE endpoint = 'ShipWithTracking' AND related_id = q.order_id AND c.call_id > d.call_id
        ), 'label_created')
    END AS outcome, d.pin
    FROM queue q LEFT JOIN deciding d USING (order_id)
)
SELECT order_id, is_new, outcome,
    CASE WHEN outcome IN ('shipped', 'update_failed', 'label_created') THEN pin END AS tracking_pin,
    order_id || '_' || tracking_pin || '.pdf' AS label_file,
    CASE WHEN outcome = 'shipped' THEN 'shipped' WHEN tracking_pin IS NOT NULL THEN 'label_created' ELSE 'accepted' END
        AS status_after
FROM outcomes JOIN queue USING (order_id)
