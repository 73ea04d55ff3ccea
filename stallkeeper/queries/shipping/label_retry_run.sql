WITH sound AS (
    SELECT order_id FROM (SELECT order_id, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders)
    WHERE json_array_length(doc -> 'order_lines') > 0 AND json_type(doc -> '$.customer.shipping_address') = 'OBJECT'
),
failed AS (
    SELECT order_id, 'postal' AS carrier, 'CreateShipment' AS endpoint, INTERVAL 60 SECOND AS pause
    FROM {postal_label_run} JOIN sound USING (order_id) WHERE outcome = 'pending'
    UNION ALL
    SELECT order_id, 'courier', 'ProcessShipment', INTERVAL 30 MINUTE
    FROM {courier_label_run} WHERE outcome = 'label_failed'
)
SELECT order_id, carrier, failed.endpoint, count(*) + 1 AS attempt, max(call_id) AS after_call_id,
    arg_max_null(called_at + pause, call_id) AS not_before
FROM failed JOIN api_calls ON related_id = order_id AND api_calls.endpoint = failed.endpoint
GROUP BY ALL
