WITH pending AS (
    SELECT file_id, landed_at, unnest(items) AS doc, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$[*]' AS items FROM landed_files WHERE kind = 'pending_orders')
),
labels AS (
    SELECT file_id, landed_at, unnest(items) AS doc, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$[*]' AS items FROM landed_files WHERE kind = 'label_log')
)
SELECT file_id, record_no, doc ->> 'order_id' AS order_id,
    TRY_CAST(doc ->> 'total_price' AS DECIMAL(18, 2)) AS total_price
FROM pending
WHERE NOT EXISTS (
    SELECT 1 FROM labels
    WHERE (labels.doc ->> 'order_id') = (pending.doc ->> 'order_id') AND (labels.doc ->> 'tracking_pin') <> ''
)
