WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
queue AS (
    SELECT order_id, coalesce(doc -> '$.order_lines[*]', []) AS lines
    FROM docs JOIN current USING (order_id)
    WHERE status = 'pending_acceptance'
)
SELECT order_id, '/orders/' || order_id || '/accept' AS path,
    to_json({'order_lines': [{'accepted': true, 'id': line ->> 'order_line_id'} FOR line IN lines]})::TEXT AS body,
    len(lines) AS line_count
FROM queue
