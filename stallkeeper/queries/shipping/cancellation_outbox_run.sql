WITH outcomes AS (SELECT shipment_id, outcome FROM {bulk_shipment_cancellation}),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY related_id, endpoint) AS tries,
        coalesce(network_error, false) OR coalesce(status_code, 500) >= 500 AS may_pass
    FROM api_calls
    QUALIFY row_number() OVER (PARTITION BY related_id, endpoint ORDER BY call_id DESC) = 1
),
handed_over AS (SELECT call_id FROM {postal_response_fields} WHERE error_code = '8064'),
undecided AS (
    SELECT order_id, split_part(label_url, '/label', 1) AS void_url,
        handed_over.call_id IS NOT NULL AND void.network_error IS NOT TRUE AS wants_refund,
        if(wants_refund, 'RequestShipmentRefund', 'VoidShipment') AS next_call
    FROM shipments
    JOIN outcomes USING (shipment_id)
    LEFT JOIN latest void ON void.related_id = order_id AND void.endpoint = 'VoidShipment'
    LEFT JOIN handed_over ON handed_over.call_id = void.call_id
    WHERE outcome IN ('pending', 'error', 'cancellation_failed') AND label_url <> ''
)
SELECT DISTINCT order_id, next_call AS endpoint, if(wants_refund, 'POST', 'DELETE') AS method,
    void_url || if(wants_refund, '/refund', '') AS path, (coalesce(tries, 0) + 1)::INT AS attempt,
    called_at + INTERVAL 60 SECOND AS not_before
FROM undecided
LEFT JOIN latest ON related_id = order_id AND latest.endpoint = next_call
WHERE call_id IS NULL OR (may_pass AND tries < 3)
