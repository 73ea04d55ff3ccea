WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
)
SELECT shipment_id, order_id, if(label_url <> '', 'postal', 'courier') AS carrier,
    '/orders/' || order_id || if(carrier = 'postal', '/tracking', '/ship') AS path,
    if(
        carrier = 'postal',
        to_json({'carrier_code': 'CPCL', 'tracking_number': tracking_pin}),
        to_json({'shipments': [{'carrier_code': 'CPAR', 'tracking_number': tracking_pin}]})
    )::TEXT AS body
FROM shipments JOIN current USING (order_id)
WHERE current.status = 'label_created'
