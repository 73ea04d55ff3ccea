WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
shipped AS (
    SELECT order_id, min(changed_at) AS shipped_at FROM order_status_history WHERE status = 'shipped' GROUP BY order_id
)
SELECT order_id, TRY_CAST(doc ->> 'shipping_deadline' AS TIMESTAMPTZ) AS deadline, shipped_at,
    CASE
        WHEN deadline IS NULL THEN 'no_deadline'
        WHEN shipped_at <= deadline THEN 'on_time'
        WHEN shipped_at > deadline THEN 'late'
        WHEN status = 'cancelled' THEN 'cancelled'
        WHEN deadline < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'overdue'
        ELSE 'open'
    END AS verdict,
    (CASE verdict
        WHEN 'late' THEN epoch_us(shipped_at)
        WHEN 'overdue' THEN epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00')
    END - epoch_us(deadline)) // 1000000 AS late_seconds
FROM docs LEFT JOIN shipped USING (order_id) LEFT JOIN current USING (order_id)
