WITH records AS (
    SELECT file_id, landed_at, unnest(items) AS doc, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$.orders[*]' AS items FROM landed_files WHERE kind = 'orders_page')
),
awaiting AS (
    SELECT doc ->> 'order_id' AS order_id, *, count(*) OVER (PARTITION BY order_id) AS deliveries
    FROM records
    WHERE (doc ->> 'order_state') = 'SHIPPING' AND order_id <> '' AND order_id NOT IN (SELECT order_id FROM shop_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id, record_no) = 1
),
merged AS (
    SELECT order_id, true AS is_new, file_id AS source_file_id, 'accepted' AS new_status, doc FROM awaiting
    UNION ALL
    SELECT order_id, false, NULL, NULL, TRY_CAST(raw_order_data AS JSON) FROM shop_orders
)
SELECT * EXCLUDE (doc), TRY_CAST(doc ->> 'total_price' AS DECIMAL(18, 2)) AS total_price,
    coalesce(len(doc -> '$.order_lines[*]'), 0) AS line_count
FROM merged
