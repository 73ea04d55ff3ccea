WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
)
SELECT order_id,
    CASE
        WHEN current.status = 'pending_acceptance' AND o.order_id IS NOT NULL THEN 'accept'
        WHEN current.status = 'accepted' AND o.order_id IS NOT NULL AND shipment_id IS NULL THEN 'label'
        WHEN current.status = 'label_created' AND shipment_id IS NOT NULL THEN 'track'
    END AS queue,
    changed_at AS since, CASE WHEN queue = 'track' THEN shipment_id END AS shipment_id,
    CASE WHEN queue = 'track' THEN tracking_pin END AS tracking_pin
FROM current LEFT JOIN shop_orders o USING (order_id) LEFT JOIN shipments USING (order_id)
WHERE queue IS NOT NULL
