WITH docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
lines AS (
    SELECT order_id, created_at, doc, unnest(doc -> '$.order_lines[*]') AS line,
        generate_subscripts(doc -> '$.order_lines[*]', 1) AS line_no
    FROM docs
)
SELECT line ->> 'order_line_id' AS order_line_id, order_id, line_no, line ->> 'offer_sku' AS sku,
    TRY_CAST(line ->> 'quantity' AS INT) AS quantity, TRY_CAST(line ->> 'price' AS DECIMAL(18, 2)) AS price,
    count(*) OVER (PARTITION BY order_line_id) AS occurrences
FROM lines
WHERE order_line_id <> ''
QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY order_id, line_no) = 1
