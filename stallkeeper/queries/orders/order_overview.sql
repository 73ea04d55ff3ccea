WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
ledger AS (
    SELECT *, TRY_CAST(regexp_extract(trim(translate(amount, '$,', ''), ' '), '^[+-]?[0-9]{1,12}(\.[0-9]+)?$')
        AS DECIMAL(18, 2)) AS money
    FROM ledger_entries
)
SELECT o.order_id, doc ->> '$.customer.customer_id' AS customer_id, current.status, tracking_pin,
    shipments.status AS shipment_status,
    (SELECT count(*) FROM ledger WHERE order_id = o.order_id) AS ledger_rows,
    (SELECT coalesce(sum(money), 0) FROM ledger WHERE order_id = o.order_id) AS ledger_total,
    (SELECT count(DISTINCT thread_id) FROM support_messages WHERE order_id = o.order_id) AS threads,
    (SELECT count(*) FROM support_messages WHERE order_id = o.order_id) AS messages,
    (SELECT count(*) FROM api_calls WHERE related_id = o.order_id AND NOT is_success) AS failed_calls
FROM docs o LEFT JOIN current USING (order_id) LEFT JOIN shipments USING (order_id)
