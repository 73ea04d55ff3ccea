WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
labelled AS (
    SELECT shipment_id, order_id, tracking_pin, (
        SELECT min(call_id) FROM api_calls
        WHERE endpoint = 'ProcessShipment' AND related_id = s.order_id AND is_success
            AND (TRY_CAST(response_body AS JSON) ->> '$.return.shipment.packages[0].barcode') = s.tracking_pin
    ) AS label_call_id
    FROM shipments s JOIN current USING (order_id)
    WHERE current.status = 'label_created' AND tracking_pin <> '' AND coalesce(label_url, '') = ''
),
followed AS (
    SELECT labelled.*, call_id, is_success, status_code
    FROM labelled LEFT JOIN api_calls
        ON related_id = order_id AND endpoint = 'ShipWithTracking' AND coalesce(call_id > label_call_id, true)
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY is_success DESC, if(is_success, call_id, -call_id)) = 1
)
SELECT shipment_id, order_id, tracking_pin,
    CASE WHEN is_success THEN 'shipped' WHEN NOT is_success THEN 'update_failed' ELSE 'pending' END AS outcome,
    call_id, CASE WHEN NOT is_success THEN coalesce(status_code, 500) END AS status_code,
    if(is_success, 'shipped', 'label_created') AS status_after
FROM followed
