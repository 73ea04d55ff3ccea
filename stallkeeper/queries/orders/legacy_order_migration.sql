WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
pending AS (
    SELECT file_id, landed_at, unnest(items) AS doc, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$[*]' AS items FROM landed_files WHERE kind = 'pending_orders')
),
accepted AS (
    SELECT file_id, landed_at, unnest(items) AS doc, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$[*]' AS items FROM landed_files WHERE kind = 'accepted_log')
),
labelled AS (
    SELECT file_id, landed_at, unnest(items) AS doc, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$[*]' AS items FROM landed_files WHERE kind = 'label_log')
),
listed AS (
    SELECT doc ->> 'order_id' AS order_id, doc FROM pending
    WHERE order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC, record_no DESC) = 1
),
owners AS (
    SELECT first(doc ->> 'order_id' ORDER BY file_id, record_no) AS owner
    FROM (SELECT *, unnest(doc -> '$.order_lines[*]') ->> 'order_line_id' AS line_id FROM pending)
    WHERE (doc ->> 'order_id') <> '' AND line_id <> ''
    GROUP BY line_id
),
merged AS (
    SELECT order_id, if(listed.doc IS NULL, status, 'pending_acceptance') AS reset,
        coalesce(listed.doc, docs.doc) AS final,
        CASE WHEN listed.doc IS NULL THEN 'kept' WHEN docs.order_id IS NULL THEN 'inserted' ELSE 'replaced' END
            AS document_change
    FROM docs LEFT JOIN current USING (order_id) FULL JOIN listed USING (order_id)
)
SELECT order_id,
    CASE
        WHEN order_id IN (SELECT doc ->> '$.order_details.order_id' FROM labelled) THEN 'shipped'
        WHEN reset = 'pending_acceptance' AND order_id IN (SELECT doc ->> 'order_id' FROM accepted) THEN 'accepted'
        ELSE reset
    END AS status,
    document_change, TRY_CAST(final ->> 'total_price' AS DECIMAL(18, 2)) AS total_price,
    (SELECT count(*) FROM owners WHERE owner = order_id) AS lines_loaded
FROM merged
