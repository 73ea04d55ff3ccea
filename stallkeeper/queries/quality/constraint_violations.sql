WITH docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
lines AS (
    SELECT order_id, created_at, doc, unnest(doc -> '$.order_lines[*]') AS line,
        generate_subscripts(doc -> '$.order_lines[*]', 1) AS line_no
    FROM docs
)
SELECT 'history_order_fk' AS rule, history_id::TEXT AS row_key
FROM order_status_history ANTI JOIN shop_orders USING (order_id)
UNION
SELECT 'shipment_order_fk', shipment_id::TEXT FROM shipments ANTI JOIN shop_orders USING (order_id)
UNION
SELECT 'message_order_fk', message_id::TEXT FROM support_messages ANTI JOIN shop_orders USING (order_id)
WHERE order_id IS NOT NULL
UNION
SELECT 'pin_unique', shipment_id::TEXT FROM shipments QUALIFY count(tracking_pin) OVER (PARTITION BY tracking_pin) > 1
UNION
SELECT 'message_unique', message_id::TEXT FROM support_messages
QUALIFY count(external_message_id) OVER (PARTITION BY external_message_id) > 1
UNION
SELECT 'sender_not_null', message_id::TEXT FROM support_messages WHERE sender_id IS NULL
UNION
SELECT 'status_length', history_id::TEXT FROM order_status_history WHERE length(status) > 50
UNION
SELECT 'document_json', order_id FROM shop_orders WHERE NOT json_valid(raw_order_data)
UNION
SELECT 'line_id_not_null', order_id FROM lines WHERE (line ->> 'order_line_id') IS NULL
UNION
SELECT 'line_id_unique', order_id FROM lines
QUALIFY count(line ->> 'order_line_id') OVER (PARTITION BY line ->> 'order_line_id') > 1
